WITH stock AS (SELECT product_id, sum(inventory)::BIGINT AS units FROM product_storage GROUP BY ALL)
SELECT line_id, product_id, quantity, coalesce(units, 0) AS available, available >= quantity AS in_stock
FROM order_detail LEFT JOIN stock USING (product_id)
