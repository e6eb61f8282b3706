-- The stand-in city and region are picked by the remainder of the id.
-- uses: typed_rows
SELECT DISTINCT
    ['New York', 'Los Angeles', 'Chicago', 'Houston', 'Phoenix'][(store_id % 5 + 5) % 5 + 1] AS city,
    ['East', 'West', 'Midwest', 'South', 'Southwest'][(store_id % 5 + 5) % 5 + 1] AS region,
    store_id::BIGINT AS store_id,
    'Store ' || store_id AS store_name
FROM typed_rows
WHERE store_id IS NOT NULL
