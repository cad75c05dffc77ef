WITH counts AS (
    SELECT 'insider_trades' AS table_name, true AS present, count(*) AS n_rows,
           count(*) - count(hash_id) AS n_null_keys,
           (SELECT count(hash_id) FROM (
               SELECT hash_id FROM insider_trades GROUP BY hash_id HAVING count(*) > 1
           )) AS n_repeated_keys,
           count(*) - count(id::TEXT || hash_id || filing_date || trade_date || ticker || insider_name
                            || trade_type || source || scraped_at || updated_at) AS n_incomplete
    FROM insider_trades
    UNION ALL
    SELECT 'source_metadata', true, count(*),
           count(*) - count(source_name),
           (SELECT count(source_name) FROM (
               SELECT source_name FROM source_metadata GROUP BY source_name HAVING count(*) > 1
           )),
           count(*) - count(source_name)
    FROM source_metadata
)
SELECT *, n_null_keys + n_repeated_keys + n_incomplete = 0 AS healthy
FROM counts
