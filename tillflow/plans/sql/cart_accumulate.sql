WITH added AS (
    SELECT user_id AS customer_id, product_id, sum(quantity) AS units, max(ts) AS latest
    FROM @_calls JOIN accounts USING (user_id) JOIN products USING (product_id)
    WHERE op = 'add_to_cart' AND quantity > 0 AND customer_info IS NOT NULL GROUP BY ALL
),
stored AS (SELECT * FROM customer_products WHERE kind = 'cart')
SELECT customer_id, product_id, coalesce(units + coalesce(stored.quantity, 0), stored.quantity)::BIGINT AS quantity,
    coalesce(latest, stored.entry_date) AS entry_date,
    CASE WHEN units IS NULL THEN 'kept' WHEN entry_id IS NULL THEN 'inserted' ELSE 'updated' END AS effect
FROM stored FULL JOIN added USING (customer_id, product_id)
