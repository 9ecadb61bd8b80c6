WITH checked AS (
    SELECT *,
        CASE
            WHEN NOT EXISTS (
                SELECT 1 FROM order_detail l JOIN shop_orders o USING (order_id)
                WHERE o.customer_id = c.user_id AND l.product_id = c.product_id AND lower(o.status)
                    IN ('delivered', 'received')
            ) THEN 'not_purchased'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
            WHEN EXISTS (
                SELECT 1 FROM customer_products e
                WHERE kind = 'review' AND e.customer_id = c.user_id AND e.product_id = c.product_id
            ) THEN 'duplicate'
        END AS flaw
    FROM @_calls c WHERE op = 'add_review'
)
SELECT call_id, user_id AS customer_id, product_id, rating,
    coalesce(flaw, if(row_number() OVER same_pair = 1, 'accepted', 'duplicate')) AS outcome
FROM checked
WINDOW same_pair AS (PARTITION BY user_id, product_id, flaw ORDER BY ts, call_id)
