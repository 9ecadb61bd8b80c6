WITH adds AS (
    SELECT r.*, coalesce(ts >= lag(ts) OVER by_customer + INTERVAL 180 SECOND, true) AS opens,
        coalesce((
            SELECT amount FROM db_calls c
            WHERE c.op = 'set_price' AND c.product_id = r.product_id AND amount BETWEEN 0 AND 99999999.99
                AND c.ts <= r.ts
            ORDER BY c.ts DESC, call_id DESC LIMIT 1
        ), q.price)::DECIMAL(10, 2) AS price_then
    FROM @_requests r JOIN @cart_quote q USING (request_id)
    WHERE outcome = 'ok' AND customer_id IS NOT NULL
    WINDOW by_customer AS (PARTITION BY customer_id ORDER BY ts, request_id)
),
carts AS (
    SELECT *, max(if(opens, ts, NULL)) OVER (PARTITION BY customer_id ORDER BY ts, request_id) AS opened_at FROM adds
)
SELECT customer_id, opened_at, product_id, sum(carts.quantity)::BIGINT AS quantity,
    first(price_then ORDER BY ts, request_id) AS price, (price * sum(carts.quantity)::BIGINT)::DECIMAL(38, 2) AS total,
    max(max(ts)) OVER (PARTITION BY customer_id, opened_at) + INTERVAL 180 SECOND AS expires_at
FROM carts GROUP BY customer_id, opened_at, product_id
