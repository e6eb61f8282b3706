-- uses: dim_store
WITH entries AS (
    SELECT try_cast(regexp_extract(trim(store_id, ' '), '^[+-]?[0-9]+$') AS INT)::BIGINT AS id, store_name, city, region
    FROM store_directory
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY listed_on DESC NULLS LAST, store_name, city, region) = 1
)
SELECT id AS store_id, store_name, city, region, true AS in_directory, id IN (SELECT store_id FROM dim_store) AS has_orders
FROM entries
UNION ALL
SELECT store_id, store_name, city, region, false, true FROM dim_store WHERE store_id NOT IN (SELECT id FROM entries)
