WITH sums AS (
    SELECT order_id, order_date, discount_order_id, count(line_id) AS n_lines, coalesce(sum(subtotal), 0) AS line_sum
    FROM shop_orders LEFT JOIN order_detail USING (order_id)
    GROUP BY ALL
)
SELECT order_id, n_lines, line_sum,
    CASE WHEN n_lines > 0 AND code_type = 'discount on order' AND order_date BETWEEN start_date AND end_date
        AND min_value_apply <= line_sum THEN max_discount ELSE 0 END::DECIMAL(10, 2) AS discount_amount,
    line_sum - discount_amount AS total_amount
FROM sums LEFT JOIN @_open_codes ON discount_id = discount_order_id
