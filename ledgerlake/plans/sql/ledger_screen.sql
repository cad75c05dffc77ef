SELECT (row_number() OVER (ORDER BY value DESC, filing_date DESC, id))::INT AS place,
       id, filing_date, ticker, insider_name, price, quantity, value
FROM insider_trades
WHERE trade_type = 'P' AND filing_date >= DATE '2024-01-01'
  AND isfinite(price) AND price >= 5 AND isfinite(value) AND value > 25000
QUALIFY place <= 1000
