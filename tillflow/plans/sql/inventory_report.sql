SELECT storage_id, city, count(DISTINCT product_id) FILTER (inventory > 0) AS n_products,
    coalesce(sum(inventory), 0)::BIGINT AS units, coalesce(sum(inventory * price), 0) AS stock_value,
    CASE WHEN capacity > 0 THEN units / capacity END AS utilisation
FROM warehouses LEFT JOIN (SELECT * FROM product_storage JOIN products USING (product_id)) USING (storage_id)
GROUP BY storage_id, city, capacity
