-- uses: typed_rows
WITH listed AS (
    SELECT product_id AS id, lower(nfc_normalize(trim(product_name, ' '))) AS name,
        lower(nfc_normalize(trim(category, ' '))) AS category
    FROM product_catalog
), sold AS (
    SELECT product_id, product_id::VARCHAR AS id, lower(nfc_normalize(product_name)) AS name,
        lower(nfc_normalize(category)) AS category
    FROM typed_rows
), judged AS (
    SELECT *,
        EXISTS (FROM listed l WHERE l.id = s.id) AS is_listed,
        EXISTS (FROM listed l WHERE l.id = s.id AND l.name = s.name) AS name_agrees,
        EXISTS (FROM listed l WHERE l.id = s.id AND l.category = s.category) AS category_agrees
    FROM sold s
)
SELECT product_id,
    bool_or(is_listed) AS in_catalog,
    count(*) AS order_count,
    count(DISTINCT name) AS name_variants,
    count(name) FILTER (NOT name_agrees) AS name_conflicts,
    count(DISTINCT category) AS category_variants,
    count(category) FILTER (NOT category_agrees) AS category_conflicts
FROM judged
GROUP BY product_id
