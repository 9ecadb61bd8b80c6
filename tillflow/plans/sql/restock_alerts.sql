WITH stock AS (SELECT product_id, sum(inventory) AS units FROM product_storage WHERE inventory > 0 GROUP BY ALL),
demand AS (
    SELECT product_id, sum(quantity) AS sold,
        (sum(quantity) FILTER (order_date >= '2024-12-04'))::BIGINT AS recent_units
    FROM order_detail JOIN shop_orders USING (order_id) WHERE quantity > 0 AND order_date < '2025-01-01' GROUP BY ALL
)
SELECT product_id, category_id, greatest(coalesce(units, 0) - sold, 0)::BIGINT AS stock_left, recent_units,
    28 * stock_left / recent_units AS days_of_cover, recent_units - stock_left AS reorder_units
FROM products JOIN demand USING (product_id) LEFT JOIN stock USING (product_id)
WHERE stock_left < recent_units
