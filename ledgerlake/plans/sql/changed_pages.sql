SELECT pages.source_name, snapshot_id, sha256(html) AS content_hash,
       CASE WHEN state.source_name IS NULL THEN 'new'
            WHEN last_content_hash = content_hash THEN 'unchanged'
            ELSE 'changed'
       END AS verdict
FROM page_snapshots pages
LEFT JOIN source_metadata state ON state.source_name = pages.source_name
WHERE status < 400 AND html <> ''
QUALIFY row_number() OVER (
    PARTITION BY pages.source_name ORDER BY fetched_at DESC, snapshot_id DESC) = 1
