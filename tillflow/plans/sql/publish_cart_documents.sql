SELECT customer_id, 'cart:' || customer_id AS cache_key,
    list(
        {product_id: product_id, name: product_name, price: price, quantity: quantity,
        total: (price * quantity)::DECIMAL(38, 2)}
        ORDER BY product_id
    ) AS cart_items,
    TIMESTAMP '2025-01-01 00:00:00' AS last_updated, TIMESTAMP '2025-01-01 00:03:00' AS expires_at
FROM customer_products JOIN products USING (product_id) WHERE kind = 'cart' GROUP BY customer_id
