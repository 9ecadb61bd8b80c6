WITH received AS (
    SELECT customer_id, order_date, line_sum,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM shop_orders JOIN @order_totals USING (order_id) WHERE lower(status) = 'received'
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM received GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS n_active, n_active / cohort_size AS retention, sum(line_sum) AS net
FROM received JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
