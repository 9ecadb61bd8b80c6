-- The lines of received orders.
SELECT * FROM order_detail JOIN shop_orders USING (order_id) WHERE lower(status) = 'received'
