WITH chained AS (
    SELECT *, row_number() OVER in_order AS place,
           owned - (lag(owned) OVER in_order)::HUGEINT - quantity AS unexplained
    FROM {{trades_with_insider}}
    WINDOW in_order AS (PARTITION BY ticker, insider ORDER BY trade_date, filing_date, id)
)
SELECT ticker, insider, count(*) AS n_trades,
       last(owned ORDER BY place) FILTER (owned IS NOT NULL) AS owned,
       last(trade_date ORDER BY place) FILTER (owned IS NOT NULL) AS as_of,
       last(title ORDER BY place) FILTER (title IS NOT NULL) AS title,
       count(unexplained) AS n_checked, count(*) FILTER (unexplained <> 0) AS n_breaks
FROM chained
GROUP BY ticker, insider
