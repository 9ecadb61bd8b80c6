WITH received AS (SELECT * FROM shop_orders JOIN @order_totals USING (order_id) WHERE lower(status) = 'received')
SELECT customer_id, fullname, count(order_id) AS n_orders, coalesce(sum(total_amount), 0) AS spend,
    coalesce(sum(floor(total_amount / 10000)), 0)::BIGINT AS points, min(order_date) AS first_order,
    max(order_date) AS last_order
FROM @customer_directory LEFT JOIN received USING (customer_id) GROUP BY ALL
