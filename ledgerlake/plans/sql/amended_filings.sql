SELECT id, first(id) OVER newest_first AS standing_id,
       (first(filing_date) OVER newest_first - filing_date)::INT AS days_later,
       price IS DISTINCT FROM first(price) OVER newest_first AS price_changed
FROM insider_trades
WHERE quantity IS NOT NULL
WINDOW newest_first AS (
    PARTITION BY ticker, lower(insider_name), trade_date, trade_type, quantity
    ORDER BY filing_date DESC, id DESC
)
QUALIFY id <> standing_id
