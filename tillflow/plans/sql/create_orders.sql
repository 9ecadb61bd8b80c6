WITH calls AS (SELECT *, try_cast(body AS JSON) AS basket FROM @_calls WHERE op = 'create_order'),
items AS (
    SELECT call_id,
        CASE WHEN json_type(item, 'product_id') LIKE '%BIGINT'
            THEN try_cast(item ->> 'product_id' AS BIGINT) END AS product_id,
        CASE WHEN json_type(item, 'quantity') LIKE '%BIGINT' THEN try_cast(item ->> 'quantity' AS INT) END AS quantity
    FROM (SELECT call_id, unnest(basket -> '$[*]') AS item FROM calls)
),
baskets AS (
    SELECT call_id, count(*) AS n_items, count(DISTINCT product_id) AS n_products, count(price) AS n_known,
        bool_or(product_id IS NULL OR quantity IS NULL) AS malformed, min(quantity) AS fewest,
        sum(quantity * price) AS line_sum
    FROM items LEFT JOIN products USING (product_id) GROUP BY ALL
),
judged AS (
    SELECT call_id, ts, discount_id, n_items, line_sum,
        CASE
            WHEN status IS NULL OR lower(status) NOT IN ('delivered', 'received', 'processing') THEN 'bad_status'
            WHEN buyer.customer_info IS NULL THEN 'unknown_customer'
            WHEN employee_id IS NOT NULL AND clerk.employee_info IS NULL THEN 'unknown_employee'
            WHEN discount_id IS NOT NULL AND discount_id NOT IN (SELECT discount_id FROM discounts)
                THEN 'unknown_discount'
            WHEN json_type(basket) IS DISTINCT FROM 'ARRAY' OR malformed THEN 'bad_json'
            WHEN fewest < 1 THEN 'bad_quantity'
            WHEN n_known < n_items THEN 'unknown_product'
            WHEN n_products < n_items THEN 'duplicate_product'
            ELSE 'created'
        END AS outcome
    FROM calls LEFT JOIN baskets USING (call_id)
    LEFT JOIN accounts buyer ON buyer.user_id = calls.user_id
    LEFT JOIN accounts clerk ON clerk.user_id = calls.employee_id
),
created AS (
    SELECT call_id,
        (SELECT coalesce(max(order_id), 0) FROM shop_orders) + row_number() OVER (ORDER BY ts, call_id) AS order_id,
        coalesce(n_items, 0)::INT AS n_lines,
        coalesce(line_sum, 0) - CASE WHEN code_type = 'discount on order' AND ts BETWEEN start_date AND end_date
            AND min_value_apply <= line_sum
            AND usagecount + row_number() OVER (PARTITION BY discount_id ORDER BY ts, call_id) < usagelimit
            THEN max_discount ELSE 0 END AS total_amount
    FROM judged LEFT JOIN @_open_codes USING (discount_id) WHERE outcome = 'created'
)
SELECT call_id, outcome, order_id, n_lines, total_amount FROM judged LEFT JOIN created USING (call_id)
