WITH known AS (
    SELECT *, epoch_us(TIMESTAMPTZ '2024-06-03 00:00:00+00') AS now
    FROM source_registry
    LEFT JOIN source_metadata USING (source_name)
    WHERE enabled IS NOT FALSE AND url_path <> ''
)
SELECT source_name,
       floor((now - epoch_us(last_successful_scrape_at)) / 1e6)::BIGINT AS since_scrape,
       floor((now - epoch_us(last_checked_at)) / 1e6)::BIGINT AS since_check,
       CASE WHEN since_scrape IS NULL OR since_scrape >= 14400 THEN 'full'
            WHEN since_check IS NULL OR since_check >= 600 THEN 'check'
            ELSE 'none'
       END AS due
FROM known
