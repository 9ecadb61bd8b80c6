WITH writes AS (
    SELECT customer_id, ts,
        coalesce(ts >= lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) + INTERVAL 180 SECOND, true) AS opens
    FROM @_requests
    WHERE customer_id IS NOT NULL AND request_id IN (SELECT request_id FROM @cart_quote WHERE outcome = 'ok')
        OR op = 'cart_load'
            AND customer_id IN (SELECT customer_id FROM customer_products JOIN products USING (product_id)
            WHERE kind = 'cart')
),
periods AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY ts) AS period_no FROM writes)
SELECT customer_id, min(ts) AS opened_at, max(ts) + INTERVAL 180 SECOND AS expires_at, count(*) AS n_writes
FROM periods GROUP BY customer_id, period_no
