WITH winners AS (
    SELECT * EXCLUDE (update_id)
    FROM source_metadata_updates
    WHERE source_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY update_id DESC) = 1
)
SELECT *, 'kept' AS action FROM source_metadata ANTI JOIN winners USING (source_name)
UNION ALL
SELECT *, if(source_name IN (SELECT source_name FROM source_metadata), 'updated', 'inserted')
FROM winners
