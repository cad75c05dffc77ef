SELECT updates.* EXCLUDE (update_id, issued_at),
       coalesce(scraped_at, min(issued_at) OVER (PARTITION BY hash_id)) AS scraped_at,
       issued_at AS updated_at,
       id IS NOT NULL AS was_stored
FROM {{valid_updates}} updates
LEFT JOIN (SELECT DISTINCT ON (hash_id) * FROM insider_trades ORDER BY id) stored USING (hash_id)
QUALIFY row_number() OVER (PARTITION BY hash_id ORDER BY issued_at DESC, update_id DESC) = 1
