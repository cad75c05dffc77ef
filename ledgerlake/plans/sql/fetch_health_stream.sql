SELECT date_trunc('hour', started_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS n_attempts,
       count(*) FILTER (status IS NULL OR status >= 400) AS n_failed,
       count(*) FILTER (status = 429) AS n_rate_limited,
       max(elapsed_ms) AS max_elapsed_ms,
       n_failed >= 3 AND n_failed > n_attempts / 2 AS alert
FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY hour_start
