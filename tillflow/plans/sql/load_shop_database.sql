WITH sizes (table_name, rows_read) AS (
    SELECT 'accounts', count(*) FROM accounts
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'warehouses', count(*) FROM warehouses
    UNION ALL SELECT 'product_storage', count(*) FROM product_storage
    UNION ALL SELECT 'discounts', count(*) FROM discounts
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
    UNION ALL SELECT 'order_detail', count(*) FROM order_detail
    UNION ALL SELECT 'bills', count(*) FROM bills
    UNION ALL SELECT 'deliveries', count(*) FROM deliveries
    UNION ALL SELECT 'customer_products', count(*) FROM customer_products
),
faulty AS (SELECT table_name, row_id FROM @check_row_rules UNION SELECT table_name, row_id FROM @check_foreign_keys),
respelled AS (
    SELECT table_name, count(DISTINCT row_id) AS n
    FROM @_enum_values ANTI JOIN faulty USING (table_name, row_id) WHERE stored NOT IN listed GROUP BY ALL
)
SELECT table_name, rows_read, count(row_id) AS rows_quarantined, rows_read - rows_quarantined AS rows_loaded,
    coalesce(n, 0) AS rows_respelled
FROM sizes LEFT JOIN faulty USING (table_name) LEFT JOIN respelled USING (table_name)
GROUP BY table_name, rows_read, n
