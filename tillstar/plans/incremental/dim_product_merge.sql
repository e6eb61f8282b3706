-- uses: dim_product, old_versions = dim_product of earlier_rows
SELECT
    coalesce(a.product_id, b.product_id) AS product_id,
    coalesce(a.valid_from, b.valid_from) AS valid_from,
    CASE WHEN b.product_sk IS NULL THEN 'insert'
         WHEN a.product_sk IS NULL THEN 'delete'
         WHEN a.product_sk <> b.product_sk OR a.unit_price IS DISTINCT FROM b.unit_price
              OR a.valid_to IS DISTINCT FROM b.valid_to THEN 'update'
         ELSE 'keep' END AS change,
    if(change = 'delete', b.product_sk, a.product_sk) AS product_sk,
    if(change = 'delete', b.unit_price, a.unit_price) AS unit_price,
    if(change = 'delete', b.valid_to, a.valid_to) AS valid_to,
    if(change = 'delete', b.is_current, a.is_current) AS is_current
FROM old_versions b
FULL JOIN dim_product a ON a.product_id = b.product_id AND a.valid_from IS NOT DISTINCT FROM b.valid_from
