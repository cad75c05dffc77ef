SELECT DISTINCT run_id, command, requests.source_name,
       CASE WHEN registry.source_name IS NULL THEN 'unknown'
            WHEN NOT enabled OR (enabled IS NULL AND command = 'full') THEN 'disabled'
            WHEN url_path IS NULL OR url_path = '' THEN 'no_path'
            ELSE 'selected'
       END AS verdict
FROM run_requests requests
LEFT JOIN source_registry registry ON registry.source_name = requests.source_name
