WITH timeline AS (
    SELECT *,
           count(*) FILTER (outcome <> 'failed') OVER in_order AS n_successes,
           lead(first_started_at) OVER in_order AS next_started_at
    FROM {{request_retry_outcomes}}
    WINDOW in_order AS (PARTITION BY source_name ORDER BY first_started_at, request_id)
)
SELECT source_name,
       first(request_id ORDER BY first_started_at, request_id) AS first_request_id,
       min(first_started_at) AS began_at, max(first_started_at) AS last_failed_at,
       count(*) AS n_requests,
       last(next_started_at ORDER BY first_started_at, request_id) AS recovered_at
FROM timeline
WHERE outcome = 'failed'
GROUP BY source_name, n_successes
HAVING count(*) >= 3
