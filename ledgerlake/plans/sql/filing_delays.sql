WITH trades AS (SELECT *, (filing_date - trade_date)::INT AS delay FROM insider_trades)
SELECT date_trunc('month', filing_date)::DATE AS month, trade_type, count(*) AS n_trades,
       count(*) FILTER (delay < 0) AS n_negative,
       median(delay::DOUBLE) FILTER (delay >= 0) AS median_delay,
       max(delay) FILTER (delay >= 0) AS max_delay,
       avg((scraped_at AT TIME ZONE 'UTC')::DATE - filing_date) AS mean_store_lag
FROM trades
GROUP BY month, trade_type
