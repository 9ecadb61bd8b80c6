WITH gross AS (SELECT order_id, sum(quantity * unit_price) AS amount FROM order_detail GROUP BY ALL),
shipping AS (
    SELECT order_id, sum(price_delivery) AS fee, sum(discount_amount) AS worth,
        bool_or(discount_amount IS NULL) AS unknown
    FROM @delivery_discounts GROUP BY ALL
)
SELECT order_id, coalesce(amount, 0) AS gross, line_sum, discount_amount::DECIMAL(38, 2) AS order_discount,
    coalesce(fee, 0) AS fees, CASE WHEN shipping.unknown THEN NULL ELSE coalesce(worth, 0) END AS fee_discount,
    line_sum - order_discount + fees - fee_discount AS payable
FROM @order_totals LEFT JOIN gross USING (order_id) LEFT JOIN shipping USING (order_id)
