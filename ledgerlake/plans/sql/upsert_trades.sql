WITH winners AS (
    SELECT *, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS updated_at
    FROM {{valid_updates}}
    QUALIFY row_number() OVER (PARTITION BY hash_id ORDER BY issued_at DESC, update_id DESC) = 1
), merged AS (
    SELECT *, 'kept' AS action FROM insider_trades ANTI JOIN winners USING (hash_id)
    UNION ALL BY NAME
    SELECT winners.*, id, scraped_at, 'updated' AS action
    FROM winners JOIN insider_trades USING (hash_id)
    UNION ALL BY NAME
    SELECT *, updated_at AS scraped_at, 'inserted' AS action,
           (SELECT greatest(max(id), 0) FROM insider_trades)
               + row_number() OVER (ORDER BY issued_at, update_id) AS id
    FROM winners ANTI JOIN insider_trades USING (hash_id)
)
SELECT hash_id, id, * EXCLUDE (hash_id, id, update_id, issued_at)
FROM merged
