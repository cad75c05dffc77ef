WITH cells AS (
    SELECT record_id,
           unnest(['filing_date', 'trade_date']) AS field,
           upper(unnest([filing_date, trade_date])) AS text
    FROM {{cleaned_raw_cells}}
), dates AS (
    SELECT record_id, field,
           CASE
               WHEN text SIMILAR TO '\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3])(:[0-5]\d){1,2})?'
                 OR text SIMILAR TO '\d{4}-\d\d?-\d\d?[ T](0?[1-9]|1[0-2])(:[0-5]\d){1,2} ?[AP]M'
                   THEN try_strptime(regexp_extract(text, '^[0-9-]+'), '%Y-%m-%d')
               WHEN text SIMILAR TO '\d\d?/\d\d?/\d{4}'
                   THEN if(try_cast(split_part(text, '/', 1) AS INT) > 12,
                           try_strptime(text, '%d/%m/%Y'), try_strptime(text, '%m/%d/%Y'))
               WHEN text SIMILAR TO '[A-Z]{3} \d\d?, \d{4}' THEN try_strptime(text, '%b %d, %Y')
               WHEN text SIMILAR TO '\d{8}' THEN try_strptime(text, '%Y%m%d')
           END::DATE AS day
    FROM cells
)
SELECT record_id,
       any_value(day) FILTER (field = 'filing_date' AND year(day) > 0) AS filing_date,
       any_value(day) FILTER (field = 'trade_date' AND year(day) > 0) AS trade_date
FROM dates
GROUP BY record_id
