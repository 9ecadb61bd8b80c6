SELECT coalesce(lower(deliveries.carrier), 'unknown') AS carrier, date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS n_shipments, count(delivered_date) AS n_delivered,
    count(*) FILTER (delivered_date > estimated_date) AS n_late,
    avg((delivered_date > estimated_date)::INT) AS late_share,
    median(delivered_date - order_date::DATE)::DOUBLE AS median_days, sum(price_delivery) AS fees
FROM deliveries JOIN shop_orders USING (order_id) GROUP BY ALL
