WITH records AS (
    SELECT product_id, product_name, description, amount AS price, category_id, ts, call_id FROM @_valid_puts
    UNION ALL
    SELECT product_id, product_name, description, price, category_id, TIMESTAMP '-infinity', 0
    FROM products ANTI JOIN @_valid_puts USING (product_id)
),
merged AS (
    SELECT product_id, product_name, description,
        coalesce((
            SELECT amount FROM db_calls c
            WHERE op = 'set_price' AND c.product_id = r.product_id AND amount BETWEEN 0 AND 99999999.99
                AND (c.ts, c.call_id) > (r.ts, r.call_id)
            ORDER BY c.ts DESC, c.call_id DESC LIMIT 1
        ), price)::DECIMAL(10, 2) AS price,
        category_id
    FROM records r
)
SELECT m.*, p.detail,
    CASE WHEN p.product_id IS NULL THEN 'inserted'
         WHEN (m.product_name, m.description, m.price, m.category_id)
            IS DISTINCT FROM (p.product_name, p.description, p.price, p.category_id) THEN 'updated'
         ELSE 'kept' END AS effect
FROM merged m LEFT JOIN products p USING (product_id)
