SELECT hash_id, filing_date, trade_date, ticker, company_name, insider_name, title, trade_type,
       price, quantity, owned, delta_own, value, form_url, source,
       TIMESTAMPTZ '2024-07-01 00:00:00+00' AS scraped_at, scraped_at AS updated_at
FROM {{checked_raw_trades}}
WHERE record_id IN (SELECT record_id FROM {{dedupe_first_wins}})
  AND hash_id NOT IN (SELECT hash_id FROM insider_trades)
