-- Each order with its first bill and delivery, and the reason why it may not be closed.
WITH facts AS (
    SELECT
        o.order_id,
        lower(o.status) AS status,
        (SELECT count(*) FROM bills b WHERE b.order_id = o.order_id) AS n_bills,
        (SELECT count(*) FROM deliveries d WHERE d.order_id = o.order_id) AS n_deliveries,
        (SELECT lower(b.status) FROM bills b WHERE b.order_id = o.order_id ORDER BY bill_id LIMIT 1) AS bill_status,
        (SELECT delivered_date FROM deliveries d WHERE d.order_id = o.order_id ORDER BY delivery_id LIMIT 1) AS arrived
    FROM shop_orders o
)
SELECT *,
    CASE WHEN n_bills = 0 THEN 'no_bill' WHEN n_deliveries = 0 THEN 'no_delivery'
         WHEN bill_status <> 'paid' THEN 'unpaid' WHEN arrived IS NULL THEN 'undelivered' END AS obstacle
FROM facts
