SELECT date_trunc('week', filing_date)::DATE AS week, if(trade_type = 'P', 'buy', 'sell') AS side,
       (row_number() OVER (PARTITION BY week, side ORDER BY abs(value) DESC, id))::INT AS place,
       id, ticker, insider_name, title, value
FROM insider_trades
WHERE isfinite(value) AND trade_type IN ('P', 'S', 'S+')
  AND regexp_matches(title, '(^|[^A-Za-z])(?i:ceo|cfo|chief executive|chief financial)([^A-Za-z]|$)')
QUALIFY place <= 10
