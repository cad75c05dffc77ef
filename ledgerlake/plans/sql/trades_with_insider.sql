-- DuckDB lower-cases letter by letter, so Unicode's two special rules are spelt out.
SELECT *,
       lower(regexp_replace(replace(insider_name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS insider
FROM insider_trades
