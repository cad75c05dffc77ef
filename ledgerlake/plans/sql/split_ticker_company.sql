WITH words AS (
    SELECT record_id, ticker AS text, company_name AS column_company,
           split_part(text, ' ', 1) AS word,
           word SIMILAR TO '[A-Z.]{1,6}' AND regexp_matches(word, '[A-Z]') AS is_symbol
    FROM {{cleaned_raw_cells}}
)
SELECT record_id,
       if(is_symbol, word, NULL) AS ticker,
       if(is_symbol, nullif(substr(text, length(word) + 2), ''), text) AS cell_company,
       coalesce(cell_company, column_company) AS company_name
FROM words
