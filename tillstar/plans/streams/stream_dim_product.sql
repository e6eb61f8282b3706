-- uses: dim_product
SELECT product_id, product_sk, unit_price, valid_from, valid_to, is_current FROM dim_product
