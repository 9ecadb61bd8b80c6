WITH earned AS (
    SELECT order_id, customer_id, order_date, floor(total_amount / 10000)::BIGINT AS points
    FROM @order_totals JOIN shop_orders USING (order_id)
)
SELECT order_id, customer_id, points,
    (coalesce(customer_info.loyalty_points, 0)
        + sum(coalesce(points, 0)) OVER (PARTITION BY customer_id ORDER BY order_date, order_id))::BIGINT AS balance
FROM earned LEFT JOIN accounts ON user_id = customer_id
