WITH last_calls AS (
    SELECT order_id, last(status ORDER BY ts, call_id) AS new_status
    FROM db_calls WHERE op = 'set_status' AND lower(status) IN ('delivered', 'received', 'processing') GROUP BY ALL
)
SELECT product_id, row_number() OVER (ORDER BY sum(quantity) DESC, product_id)::INT AS position, product_name,
    sum(quantity)::BIGINT AS sales_count
FROM shop_orders LEFT JOIN last_calls USING (order_id) JOIN order_detail USING (order_id)
    JOIN products USING (product_id)
WHERE lower(coalesce(new_status, status)) = 'received'
GROUP BY product_id, product_name QUALIFY position <= 100
