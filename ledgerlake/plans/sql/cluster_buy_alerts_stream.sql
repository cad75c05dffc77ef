WITH purchases AS (
    SELECT ticker, trade_date, insider_name, hash_id AS new_hash
    FROM {{checked_raw_trades}}
    WHERE missing IS NULL AND trade_type = 'P'
      AND hash_id NOT IN (SELECT hash_id FROM insider_trades)
    UNION ALL
    SELECT ticker, trade_date, insider_name, NULL FROM insider_trades WHERE trade_type = 'P'
)
SELECT ticker, date_trunc('week', trade_date)::DATE AS week,
       count(DISTINCT lower(insider_name)) FILTER (new_hash IS NULL) AS insiders_before,
       count(DISTINCT lower(insider_name)) AS insiders_after,
       count(DISTINCT new_hash) AS n_new_trades
FROM purchases
GROUP BY ticker, week
HAVING insiders_after >= 2 AND insiders_after > insiders_before
