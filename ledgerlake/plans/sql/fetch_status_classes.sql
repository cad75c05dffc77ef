SELECT source_name, (started_at AT TIME ZONE 'UTC')::DATE AS day,
       CASE WHEN status IS NULL THEN 'network_error'
            WHEN status < 400 THEN 'ok'
            WHEN status = 429 THEN 'rate_limited'
            WHEN status IN (500, 502, 503, 504) THEN 'retryable'
            ELSE 'fatal'
       END AS status_class,
       count(*) AS n_attempts, count(DISTINCT request_id) AS n_requests,
       coalesce(sum(elapsed_ms), 0)::BIGINT AS total_ms
FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY ALL
