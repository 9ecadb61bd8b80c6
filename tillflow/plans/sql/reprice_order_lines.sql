SELECT line_id, p.price AS new_unit_price,
    CASE WHEN code_type = 'discount on categories' AND c.category_id = p.category_id
        AND TIMESTAMP '2025-01-01' BETWEEN start_date AND end_date AND min_value_apply <= quantity * p.price
        THEN max_discount ELSE 0 END::DECIMAL(10, 2) AS discount_amount,
    (quantity * p.price - discount_amount)::DECIMAL(38, 2) AS new_subtotal,
    new_subtotal - subtotal AS difference
FROM order_detail
LEFT JOIN products p USING (product_id)
LEFT JOIN @_open_codes c ON discount_id = discount_product_id
