WITH urls AS (
    SELECT source_name,
           'http://screener.example'
               || regexp_replace(url_path, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
               || if(contains(url_path, '?'), '&', '?') || 'maxrows=100' AS url
    FROM source_registry
    WHERE enabled IS NOT FALSE AND url_path <> ''
)
SELECT *, count(*) OVER (PARTITION BY url) AS n_sharing
FROM urls
