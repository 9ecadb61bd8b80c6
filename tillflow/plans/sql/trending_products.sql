SELECT product_id, position, 'product:' || product_id AS cache_key, product_name, price, description, sales_count,
    TIMESTAMP '2025-01-01 01:00:00' AS expires_at
FROM @_ranking
