WITH deletions AS (SELECT line_id, min(ts) AS deleted_at FROM db_calls WHERE op = 'delete_line' GROUP BY ALL),
sums AS (
    SELECT order_id, max(deleted_at) AS changed_at, count(deleted_at) AS n_deleted, count(*) - n_deleted AS n_lines,
        coalesce(sum(subtotal) FILTER (deleted_at IS NULL), 0) AS line_sum
    FROM order_detail LEFT JOIN deletions USING (line_id)
    GROUP BY order_id HAVING n_deleted > 0
)
SELECT sums.*,
    line_sum - CASE WHEN code_type = 'discount on order' AND changed_at BETWEEN start_date AND end_date
        AND min_value_apply <= line_sum THEN max_discount ELSE 0 END AS total_amount
FROM sums JOIN shop_orders USING (order_id) LEFT JOIN @_open_codes ON discount_id = discount_order_id
