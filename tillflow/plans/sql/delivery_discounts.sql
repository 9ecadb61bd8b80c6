SELECT delivery_id, order_id, price_delivery,
    CASE WHEN code_type = 'discount on delivery' AND order_date BETWEEN start_date AND end_date
        AND min_value_apply <= price_delivery THEN max_discount ELSE 0 END::DECIMAL(10, 2) AS discount_amount,
    (price_delivery - discount_amount)::DECIMAL(38, 2) AS net_fee
FROM deliveries LEFT JOIN shop_orders USING (order_id) LEFT JOIN @_open_codes ON discount_id = delivery_discount
