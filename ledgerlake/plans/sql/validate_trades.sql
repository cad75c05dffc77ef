SELECT record_id, missing IS NULL AS is_valid, missing
FROM {{checked_raw_trades}}
