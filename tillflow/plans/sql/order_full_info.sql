SELECT line_id, order_id, order_date, status, total_amount, customer_id, buyer.customer_info.address,
    clerk.fullname AS employee_name, product_name, quantity, unit_price, discount_code AS discount_applied
FROM order_detail
JOIN shop_orders USING (order_id)
JOIN @order_totals USING (order_id)
JOIN products USING (product_id)
JOIN accounts buyer ON buyer.user_id = customer_id AND buyer.customer_info IS NOT NULL
LEFT JOIN accounts clerk ON clerk.user_id = employee_id
LEFT JOIN discounts ON discount_id = discount_product_id
