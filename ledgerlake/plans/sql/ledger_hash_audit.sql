WITH texts AS (
    SELECT *,
           array_to_string([
               coalesce(regexp_replace(
                   part, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'none')
               FOR part IN [filing_date::TEXT, insider_name, price::TEXT, quantity::TEXT, ticker,
                            title, trade_date::TEXT, trade_type, value::TEXT]
           ], '|') AS joined
    FROM insider_trades
), rehashed AS (
    -- DuckDB lower-cases letter by letter, so Unicode's two special rules are spelt out.
    SELECT id, hash_id,
           sha256(lower(regexp_replace(replace(joined, 'İ', 'i̇'), '(\pL)Σ(\PL)', '\1ς\2', 'g')))
               AS expected_hash,
           updated_at > scraped_at AS edited
    FROM texts
)
SELECT *, expected_hash IN (SELECT hash_id FROM insider_trades) AS collides
FROM rehashed
WHERE expected_hash <> hash_id
