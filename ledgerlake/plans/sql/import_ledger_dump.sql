SELECT *
FROM insider_trades
WHERE hash_id <> ''
  AND COLUMNS('^(filing_date|trade_date|ticker|company_name|insider_name|trade_type|source)$')
      IS NOT NULL
