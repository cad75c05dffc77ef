WITH cells AS (
    SELECT record_id,
           unnest(['price', 'delta_own', 'value']) AS field,
           trim(translate(unnest([price, delta_own, value]), ',$£€', '')) AS text
    FROM {{cleaned_raw_cells}}
), numbers AS (
    SELECT record_id, field,
           CASE WHEN text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?( *%)?'
                THEN try_cast(rtrim(text, ' %') AS DOUBLE) / if(suffix(text, '%'), 100, 1)
           END AS number
    FROM cells
)
SELECT record_id,
       any_value(number) FILTER (field = 'price' AND isfinite(number)) AS price,
       any_value(number) FILTER (field = 'delta_own' AND isfinite(number)) AS delta_own,
       any_value(number) FILTER (field = 'value' AND isfinite(number)) AS value
FROM numbers
GROUP BY record_id
