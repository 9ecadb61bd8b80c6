WITH uses (use_kind, use_id, discount_id, used_at) AS (
    SELECT 'order', order_id, discount_order_id, order_date FROM shop_orders
    UNION ALL
    SELECT 'delivery', delivery_id, delivery_discount, order_date FROM deliveries JOIN shop_orders USING (order_id)
)
SELECT uses.*, row_number() OVER (PARTITION BY discount_id ORDER BY used_at, use_kind, use_id) AS use_no,
    usagecount + use_no < usagelimit AS within_limit
FROM uses JOIN discounts USING (discount_id)
