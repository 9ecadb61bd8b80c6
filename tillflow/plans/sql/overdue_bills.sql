WITH owing AS (
    SELECT order_id, (DATE '2025-01-01' - min(due_date)::DATE)::INT AS age
    FROM bills
    WHERE coalesce(lower(status), 'pending') = 'pending'
        AND order_id NOT IN (SELECT order_id FROM bills WHERE lower(status) = 'paid')
    GROUP BY ALL
)
SELECT customer_id,
    CASE WHEN age <= 0 THEN 'not_due' WHEN age <= 30 THEN '1_30' WHEN age <= 60 THEN '31_60' WHEN age <= 90 THEN '61_90'
         ELSE 'over_90' END AS age_band,
    count(DISTINCT order_id) AS n_orders, coalesce(sum(quantity * unit_price), 0) AS amount_owed,
    max(age) AS oldest_days
FROM owing JOIN shop_orders USING (order_id) LEFT JOIN order_detail USING (order_id) GROUP BY ALL
