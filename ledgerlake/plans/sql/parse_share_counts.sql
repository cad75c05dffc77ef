WITH cut AS (
    SELECT record_id,
           trim(split_part(replace(quantity, ',', ''), '.', 1)) AS quantity,
           trim(split_part(replace(owned, ',', ''), '.', 1)) AS owned
    FROM {{cleaned_raw_cells}}
)
SELECT record_id,
       if(quantity SIMILAR TO '[+-]?[0-9]+', try_cast(quantity AS BIGINT), NULL) AS quantity,
       if(owned SIMILAR TO '[+-]?[0-9]+', try_cast(owned AS BIGINT), NULL) AS owned
FROM cut
