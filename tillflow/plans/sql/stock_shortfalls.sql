WITH stock AS (SELECT product_id, sum(inventory) AS units FROM product_storage WHERE inventory > 0 GROUP BY ALL),
served AS (
    SELECT *, coalesce(units, 0)::BIGINT AS opening_stock,
        least(quantity, greatest(0, sum(quantity) OVER so_far - opening_stock))::BIGINT AS short
    FROM order_detail JOIN shop_orders USING (order_id) LEFT JOIN stock USING (product_id)
    WHERE product_id IS NOT NULL AND quantity > 0
    WINDOW so_far AS (PARTITION BY product_id ORDER BY order_date, line_id)
)
SELECT product_id, opening_stock, sum(quantity)::BIGINT AS demand, sum(short)::BIGINT AS units_short,
    count(*) FILTER (short > 0) AS lines_short,
    first(line_id ORDER BY order_date, line_id) FILTER (short > 0) AS first_short_line,
    min(order_date) FILTER (short > 0) AS first_short_date, coalesce(sum(short * unit_price), 0) AS value_short
FROM served GROUP BY product_id, opening_stock HAVING units_short > 0
