SELECT stock_id, product_id, product_name, storage_id, city AS warehouse_city, inventory
FROM product_storage JOIN products USING (product_id) JOIN warehouses USING (storage_id)
