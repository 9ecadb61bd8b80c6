WITH updates AS (
    SELECT c.line_id, c.ts, c.order_id, c.amount,
        coalesce(lag(c.order_id) OVER by_line, l.order_id) AS left_order, lead(call_id) OVER by_line IS NULL AS is_last
    FROM @_calls c JOIN order_detail l USING (line_id)
    WHERE op = 'update_line' AND c.order_id IN (SELECT order_id FROM shop_orders)
    WINDOW by_line AS (PARTITION BY line_id ORDER BY ts, call_id)
),
final_lines AS (
    SELECT line_id, order_id, subtotal FROM order_detail ANTI JOIN updates USING (line_id)
    UNION ALL SELECT line_id, order_id, amount FROM updates WHERE is_last
),
touched AS (
    SELECT order_id, max(ts) AS changed_at
    FROM (SELECT order_id, ts FROM updates UNION ALL SELECT left_order, ts FROM updates) GROUP BY ALL
),
sums AS (
    SELECT order_id, changed_at, count(line_id) AS n_lines, coalesce(sum(subtotal), 0) AS line_sum
    FROM touched LEFT JOIN final_lines USING (order_id) GROUP BY ALL
)
SELECT sums.*,
    line_sum - CASE WHEN code_type = 'discount on order' AND changed_at BETWEEN start_date AND end_date
        AND min_value_apply <= line_sum THEN max_discount ELSE 0 END AS total_amount
FROM sums JOIN shop_orders USING (order_id) LEFT JOIN @_open_codes ON discount_id = discount_order_id
