SELECT record_id, source, scraped_at, ticker_href,
       nullif(trim(regexp_replace(
           COLUMNS(* EXCLUDE (record_id, source, scraped_at, ticker_href, link_html)),
           '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' '), '')
           AS "\0"
FROM (SELECT DISTINCT * FROM raw_trade_rows)
