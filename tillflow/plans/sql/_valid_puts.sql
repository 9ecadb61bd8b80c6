-- Each product's last valid put.
SELECT product_id, ts, call_id, product_args.product_name, product_args.description, amount, category_id
FROM @_calls
WHERE op = 'put_product' AND product_id IS NOT NULL AND category_id IS NOT NULL
    AND length(product_args.product_name) <= 255 AND amount BETWEEN 0 AND 99999999.99
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ts DESC, call_id DESC) = 1
