WITH trades AS (
    SELECT *, if(trade_type = 'P', 'buy', 'sell') AS side
    FROM {{trades_with_insider}}
    WHERE trade_type IN ('P', 'S', 'S+')
), quotes AS (
    SELECT ticker, trade_date AS day, quantile_disc(price, 0.5) AS quote
    FROM trades
    WHERE isfinite(price) AND price > 0
    GROUP BY ALL
), followed AS (
    SELECT insider, side,
           (SELECT arg_min(quote, day) FROM quotes
            WHERE ticker = trades.ticker AND day - filing_date BETWEEN 1 AND 30) AS entry,
           (SELECT arg_min(quote, day) FROM quotes
            WHERE ticker = trades.ticker AND day - filing_date BETWEEN 91 AND 120) AS exit
    FROM trades
)
SELECT insider, side, count(*) AS n_trades, count(exit / entry) AS n_measured,
       count(*) FILTER (if(side = 'buy', exit > entry, exit < entry)) AS n_right,
       quantile_disc(exit / entry, 0.5) AS median_ratio
FROM followed
GROUP BY ALL
