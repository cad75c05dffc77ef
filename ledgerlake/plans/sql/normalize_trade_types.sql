WITH texts AS (
    SELECT record_id, trade_type_raw AS text, upper(text) AS loud,
           regexp_extract(loud, '^([A-Z][+-]?) ?-', 1) AS code,
           code IN ('P', 'S', 'S+', 'G', 'A', 'O') AS has_code
    FROM {{cleaned_raw_cells}}
)
SELECT record_id,
       CASE WHEN has_code THEN code
            WHEN loud IN ('P', 'S', 'S+', 'G', 'A', 'O') THEN loud
            WHEN loud LIKE '%P - PURCHASE%' THEN 'P'
            WHEN loud LIKE '%S - SALE%' AND loud NOT LIKE '%+%' THEN 'S'
            WHEN loud LIKE '%S + %' OR loud LIKE '%SALE + OPTION EXERCISE%' THEN 'S+'
            WHEN loud LIKE '%G - GIFT%' THEN 'G'
            WHEN loud LIKE '%A - AWARD%' THEN 'A'
            WHEN text IS NOT NULL THEN 'UNK'
       END AS trade_type,
       CASE WHEN has_code THEN nullif(trim(substr(text, instr(text, '-') + 1)), '')
            WHEN loud <> 'O' THEN text
       END AS description
FROM texts
