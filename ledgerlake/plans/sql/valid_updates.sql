SELECT *
FROM trade_updates
WHERE hash_id <> ''
  AND COLUMNS('^(filing_date|trade_date|ticker|company_name|insider_name|trade_type|source)$')
      IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY update_id) = 1
