WITH starts AS (
    SELECT source_name, snapshot_id, fetched_at, sha256(html) AS content_hash,
           row_number() OVER in_order AS place,
           count(*) OVER (PARTITION BY source_name) AS n_pages
    FROM page_snapshots
    WHERE status < 400 AND html <> ''
    WINDOW in_order AS (PARTITION BY source_name ORDER BY fetched_at, snapshot_id)
    QUALIFY html IS DISTINCT FROM lag(html) OVER in_order
)
SELECT source_name, (row_number() OVER in_order)::INT AS version, snapshot_id, content_hash,
       fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to,
       coalesce(lead(place) OVER in_order, n_pages + 1) - place AS n_snapshots
FROM starts
WINDOW in_order AS (PARTITION BY source_name ORDER BY place)
