WITH cells AS (
    SELECT (scraped_at AT TIME ZONE 'UTC')::DATE AS day,
           unnest(['filing_date', 'trade_date', 'ticker', 'trade_type_raw', 'price', 'quantity',
                   'owned', 'delta_own', 'value']) AS field,
           unnest([raw.filing_date, raw.trade_date, raw.ticker, raw.trade_type_raw, raw.price,
                   raw.quantity, raw.owned, raw.delta_own, raw.value]) AS text,
           unnest([typed.filing_date IS NULL, typed.trade_date IS NULL, typed.ticker IS NULL,
                   typed.trade_type = 'UNK', typed.price IS NULL, typed.quantity IS NULL,
                   typed.owned IS NULL, typed.delta_own IS NULL,
                   typed.value IS NULL OR value_derived]) AS failed
    FROM {{cleaned_raw_cells}} raw
    JOIN {{type_raw_trades}} typed USING (record_id)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY day, field, text) AS n_alike FROM cells
)
SELECT day, field,
       count(*) - count(text) AS n_blank,
       count(text) FILTER (failed) AS n_unreadable,
       count(text) FILTER (NOT failed) AS n_read,
       first(text ORDER BY n_alike DESC, text) FILTER (failed AND text IS NOT NULL) AS top_unreadable
FROM counted
GROUP BY day, field
