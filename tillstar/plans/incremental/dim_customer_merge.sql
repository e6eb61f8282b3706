-- uses: dim_customer, old_versions = dim_customer of earlier_rows
SELECT
    coalesce(a.customer_id, b.customer_id) AS customer_id,
    coalesce(a.valid_from, b.valid_from) AS valid_from,
    CASE WHEN b.customer_sk IS NULL THEN 'insert'
         WHEN a.customer_sk IS NULL THEN 'delete'
         WHEN a.customer_sk <> b.customer_sk OR a.tier <> b.tier OR a.valid_to IS DISTINCT FROM b.valid_to THEN 'update'
         ELSE 'keep' END AS change,
    if(change = 'delete', b.customer_sk, a.customer_sk) AS customer_sk,
    if(change = 'delete', b.tier, a.tier) AS tier,
    if(change = 'delete', b.valid_to, a.valid_to) AS valid_to,
    if(change = 'delete', b.is_current, a.is_current) AS is_current
FROM old_versions b
FULL JOIN dim_customer a
    ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.valid_from IS NOT DISTINCT FROM b.valid_from
