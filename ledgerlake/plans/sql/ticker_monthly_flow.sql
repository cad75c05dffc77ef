WITH months AS (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month,
           count(*) FILTER (trade_type = 'P') AS n_buys,
           count(*) FILTER (trade_type <> 'P') AS n_sells,
           count(DISTINCT insider) AS n_insiders,
           coalesce(sum(abs(value)) FILTER (trade_type = 'P' AND isfinite(value)), 0) AS bought,
           coalesce(sum(abs(value)) FILTER (trade_type <> 'P' AND isfinite(value)), 0) AS sold,
           coalesce(sum(abs(quantity) * if(trade_type = 'P', 1, -1)), 0)::BIGINT AS net_shares
    FROM {{trades_with_insider}}
    WHERE trade_type IN ('P', 'S', 'S+')
    GROUP BY ticker, month
)
SELECT *, (sum(net_shares) OVER (PARTITION BY ticker ORDER BY month))::BIGINT AS running_net_shares
FROM months
