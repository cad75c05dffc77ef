SELECT date_trunc('month', filing_date)::DATE AS filing_month, count(*) AS n_trades,
       count(DISTINCT ticker) AS n_tickers, count(price) AS n_priced,
       min(id) AS min_id, max(id) AS max_id, min(hash_id) AS min_hash
FROM insider_trades
GROUP BY filing_month
