WITH lines AS (
    SELECT line_id, order_id, order_date, customer_id, product_id, quantity, coalesce(subtotal, 0) AS line_amount,
        (greatest(line_amount, 0) * 100)::HUGEINT AS cents, (discount_amount * 100)::HUGEINT AS discount
    FROM order_detail JOIN shop_orders USING (order_id) JOIN @order_totals USING (order_id)
), weighed AS (
    SELECT *, CASE WHEN sum(cents) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE cents END AS weight FROM lines
), divided AS (
    SELECT *, (discount * weight % whole + whole) % whole AS rest, (discount * weight - rest) // whole AS floored
    FROM (SELECT *, sum(weight) OVER (PARTITION BY order_id) AS whole FROM weighed)
), shared AS (
    SELECT *, floored + (row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, line_id)
        <= discount - sum(floored) OVER (PARTITION BY order_id))::INT AS share
    FROM divided
)
SELECT line_id, order_id, order_date::DATE AS order_day, user_id AS customer_id, products.product_id, category_name,
    quantity, line_amount, share::DECIMAL(18, 0) * 0.01 AS discount_share, line_amount - discount_share AS net
FROM shared
LEFT JOIN accounts ON user_id = shared.customer_id AND customer_info IS NOT NULL
LEFT JOIN products ON products.product_id = shared.product_id
LEFT JOIN categories USING (category_id)
