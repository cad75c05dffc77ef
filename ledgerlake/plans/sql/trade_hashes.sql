SELECT record_id, hash_id
FROM {{checked_raw_trades}}
