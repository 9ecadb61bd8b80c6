WITH stock AS (SELECT product_id, sum(inventory) AS units FROM product_storage GROUP BY ALL)
SELECT request_id, product_id, quantity,
    CASE WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
         WHEN p.price IS NULL OR units IS NULL THEN 'product_not_found'
         WHEN quantity > units THEN 'not_enough_inventory' ELSE 'ok' END AS outcome,
    if(outcome = 'ok', p.product_name, NULL) AS product_name, if(outcome = 'ok', p.price, NULL) AS price,
    if(outcome = 'ok', p.price * quantity, NULL)::DECIMAL(38, 2) AS total
FROM @_requests LEFT JOIN products p USING (product_id) LEFT JOIN stock USING (product_id)
WHERE op = 'cart_add'
