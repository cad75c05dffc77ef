WITH purchases AS (SELECT * FROM {{trades_with_insider}} WHERE trade_type = 'P')
SELECT days.ticker, days.trade_date, min(span.trade_date) AS first_trade_date,
       count(DISTINCT insider) AS insider_count, count(*) AS trade_count,
       coalesce(sum(abs(quantity)), 0)::BIGINT AS total_quantity,
       coalesce(sum(abs(value)) FILTER (isfinite(value)), 0) AS total_value
FROM (SELECT DISTINCT ticker, trade_date FROM purchases) days
JOIN purchases span
  ON span.ticker = days.ticker AND span.trade_date BETWEEN days.trade_date - 6 AND days.trade_date
GROUP BY days.ticker, days.trade_date
HAVING insider_count >= 2
