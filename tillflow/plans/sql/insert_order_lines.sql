WITH checked AS (
    SELECT *,
        CASE
            WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
            WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order'
            WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
            WHEN discount_id IS NOT NULL AND discount_id NOT IN (SELECT discount_id FROM discounts)
                THEN 'unknown_discount'
            WHEN EXISTS (SELECT 1 FROM order_detail l WHERE l.order_id = c.order_id AND l.product_id = c.product_id)
                THEN 'duplicate'
        END AS flaw
    FROM @_calls c WHERE op = 'insert_line'
),
inserted AS (
    SELECT call_id, price AS unit_price,
        CASE WHEN code_type = 'discount on categories' AND d.category_id = p.category_id
            AND ts BETWEEN start_date AND end_date AND min_value_apply <= quantity * price
            THEN max_discount ELSE 0 END::DECIMAL(10, 2) AS discount_amount,
        (quantity * price - discount_amount)::DECIMAL(38, 2) AS subtotal
    FROM checked LEFT JOIN products p USING (product_id) LEFT JOIN @_open_codes d USING (discount_id)
    WHERE flaw IS NULL
    QUALIFY product_id IS NULL OR row_number() OVER (PARTITION BY order_id, product_id ORDER BY ts, call_id) = 1
)
SELECT call_id, coalesce(flaw, if(inserted.call_id IS NULL, 'duplicate', 'inserted')) AS outcome,
    unit_price, discount_amount, subtotal
FROM checked LEFT JOIN inserted USING (call_id)
