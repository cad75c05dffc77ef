SELECT id, ticker, price, median(price) OVER same_month AS median_price,
       price / median_price AS ratio
FROM insider_trades
WHERE trade_type IN ('P', 'S', 'S+') AND isfinite(price) AND price > 0
WINDOW same_month AS (PARTITION BY ticker, date_trunc('month', trade_date))
QUALIFY count(*) OVER same_month >= 5 AND (price > 5 * median_price OR price * 5 < median_price)
