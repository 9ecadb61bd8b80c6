SELECT bill_id, order_id, transaction_id, create_date, bills.status, payment_method, fullname AS employee_name,
    sum(unit_price * quantity) AS total_bill_amount
FROM bills JOIN shop_orders USING (order_id) JOIN order_detail USING (order_id) JOIN accounts ON user_id = employee_id
GROUP BY ALL
