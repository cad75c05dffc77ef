SELECT source, count(*) AS n_trades, count(*) FILTER (updated_at > scraped_at) AS n_edited,
       min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at,
       CASE WHEN source_name IS NULL THEN 'unregistered'
            WHEN NOT enabled THEN 'disabled'
            ELSE 'enabled'
       END AS standing
FROM insider_trades
LEFT JOIN source_registry ON source_name = source
GROUP BY ALL
