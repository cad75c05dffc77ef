SELECT attempt_id, pages.snapshot_id AS fresh_snapshot_id,
       (epoch_us(started_at) - epoch_us(fetched_at)) // 1000000 AS age_seconds
FROM fetch_log attempts
LEFT JOIN page_snapshots pages
       ON pages.url = attempts.url
      AND pages.status = 200
      AND epoch_us(started_at) - epoch_us(fetched_at) BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (
    PARTITION BY attempt_id ORDER BY fetched_at DESC, pages.snapshot_id DESC) = 1
