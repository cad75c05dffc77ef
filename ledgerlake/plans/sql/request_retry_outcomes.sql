SELECT request_id, source_name,
       min(started_at) OVER request AS first_started_at,
       count(*) OVER request AS n_attempts,
       count(*) FILTER (status = 429) OVER request AS n_rate_limited,
       status AS final_status,
       CASE WHEN status IS NULL OR status >= 400 THEN 'failed'
            WHEN attempt_no > 1 THEN 'recovered'
            ELSE 'first_try'
       END AS outcome
FROM (SELECT DISTINCT * FROM fetch_log)
WINDOW request AS (PARTITION BY request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt_no DESC, attempt_id DESC) = 1
