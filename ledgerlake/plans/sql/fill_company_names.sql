SELECT record_id, raw.ticker, raw.filing_date, ledger.company_name, ledger.id AS ledger_id
FROM {{checked_raw_trades}} raw
LEFT JOIN insider_trades ledger
       ON ledger.ticker = raw.ticker
      AND ledger.filing_date <= raw.filing_date
      AND ledger.company_name IS NOT NULL
WHERE missing = 'company_name'
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ledger.filing_date DESC, id DESC) = 1
