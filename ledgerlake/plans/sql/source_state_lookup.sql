SELECT requests.source_name, count(DISTINCT run_id) AS n_runs,
       state.source_name IS NOT NULL AS found, state.* EXCLUDE (source_name)
FROM run_requests requests
LEFT JOIN source_metadata state ON state.source_name = requests.source_name
GROUP BY ALL
