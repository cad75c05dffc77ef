SELECT hash_id, min(record_id) AS record_id, first(source ORDER BY record_id) AS source,
       count(DISTINCT record_id) AS n_records, count(DISTINCT source) AS n_sources
FROM {{checked_raw_trades}}
WHERE missing IS NULL
GROUP BY hash_id
