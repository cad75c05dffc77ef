SELECT *,
       array_to_string([coalesce(part, 'none') FOR part IN [
           filing_date::TEXT, insider_name, price::TEXT, quantity::TEXT, ticker, title,
           trade_date::TEXT, trade_type, value::TEXT]], '|') AS joined,
       -- DuckDB lower-cases letter by letter, so Unicode's two special rules are spelt out.
       sha256(lower(regexp_replace(replace(joined, 'İ', 'i̇'), '(\pL)Σ(\PL)', '\1ς\2', 'g'))) AS hash_id,
       nullif(concat_ws(',',
           if(filing_date IS NULL, 'filing_date', NULL),
           if(trade_date IS NULL, 'trade_date', NULL),
           if(ticker IS NULL, 'ticker', NULL),
           if(company_name IS NULL, 'company_name', NULL),
           if(insider_name IS NULL, 'insider_name', NULL),
           if(trade_type IS NULL, 'trade_type', NULL),
           if(source IS NULL, 'source', NULL)), '') AS missing
FROM {{type_raw_trades}}
