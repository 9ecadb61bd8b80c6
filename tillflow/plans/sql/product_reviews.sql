SELECT product_id, customer_id, product_name, rating, content, entry_date AS review_date
FROM customer_products JOIN products USING (product_id) WHERE kind = 'review'
