WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY hash_id ORDER BY issued_at, update_id) AS version
    FROM {{valid_updates}}
    UNION ALL BY NAME
    SELECT *, 0 AS version FROM insider_trades
), compared AS (
    SELECT b.update_id, b.hash_id, b.version, a.version IS NULL AS is_first,
           nullif(concat_ws(',',
               if(a.filing_date IS DISTINCT FROM b.filing_date, 'filing_date', NULL),
               if(a.trade_date IS DISTINCT FROM b.trade_date, 'trade_date', NULL),
               if(a.ticker IS DISTINCT FROM b.ticker, 'ticker', NULL),
               if(a.company_name IS DISTINCT FROM b.company_name, 'company_name', NULL),
               if(a.insider_name IS DISTINCT FROM b.insider_name, 'insider_name', NULL),
               if(a.title IS DISTINCT FROM b.title, 'title', NULL),
               if(a.trade_type IS DISTINCT FROM b.trade_type, 'trade_type', NULL),
               if(a.price IS DISTINCT FROM b.price, 'price', NULL),
               if(a.quantity IS DISTINCT FROM b.quantity, 'quantity', NULL),
               if(a.owned IS DISTINCT FROM b.owned, 'owned', NULL),
               if(a.delta_own IS DISTINCT FROM b.delta_own, 'delta_own', NULL),
               if(a.value IS DISTINCT FROM b.value, 'value', NULL),
               if(a.form_url IS DISTINCT FROM b.form_url, 'form_url', NULL),
               if(a.source IS DISTINCT FROM b.source, 'source', NULL)), '') AS differing
    FROM versions b
    LEFT JOIN versions a ON a.hash_id = b.hash_id AND a.version = b.version - 1
    WHERE b.version > 0
)
SELECT update_id, hash_id, version::INT AS version,
       CASE WHEN is_first THEN 'insert' WHEN differing IS NULL THEN 'touch' ELSE 'change' END AS effect,
       if(is_first, NULL, differing) AS changed_fields
FROM compared
