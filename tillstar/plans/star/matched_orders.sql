-- Every typed order with the product version (p) and the customer version (c) valid on its date.
-- uses: typed_rows, dim_product, dim_customer
SELECT o.*, p, c
FROM typed_rows o
LEFT JOIN dim_product p
    ON p.product_id = o.product_id AND o.order_date BETWEEN p.valid_from AND coalesce(p.valid_to, 'infinity')
LEFT JOIN dim_customer c
    ON c.customer_id = o.customer_id AND o.order_date BETWEEN c.valid_from AND coalesce(c.valid_to, 'infinity')
