SELECT ['category', 'month', NULL, 'all'][grouping(order_month, category_id) + 1] AS grain, order_month, category_id,
    count(DISTINCT order_id) AS n_orders, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(quantity * unit_price), 0) AS gross, coalesce(sum(subtotal), 0) AS net
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM @_sold_lines)
    LEFT JOIN products USING (product_id)
GROUP BY ROLLUP (order_month, category_id)
