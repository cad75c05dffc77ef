WITH timeline AS (
    SELECT started_at,
           epoch_us(started_at) - lag(epoch_us(started_at)) OVER (ORDER BY started_at) AS pause
    FROM (SELECT DISTINCT * FROM fetch_log)
)
SELECT (started_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_attempts,
       count(*) FILTER (pause < 1000000) AS n_too_soon
FROM timeline
GROUP BY day
