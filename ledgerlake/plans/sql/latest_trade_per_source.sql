SELECT source, hash_id, id, filing_date
FROM insider_trades
QUALIFY row_number() OVER (PARTITION BY source ORDER BY filing_date DESC, id DESC) = 1
