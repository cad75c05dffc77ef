WITH ranked AS (
    SELECT update_id,
           row_number() OVER (PARTITION BY hash_id ORDER BY issued_at, update_id) AS turn
    FROM {{valid_updates}}
)
SELECT DISTINCT update_id, hash_id,
       CASE WHEN turn IS NULL THEN 'rejected'
            WHEN hash_id IN (SELECT hash_id FROM insider_trades) THEN 'already_stored'
            WHEN turn = 1 THEN 'inserted'
            ELSE 'repeat'
       END AS outcome
FROM trade_updates
LEFT JOIN ranked USING (update_id)
