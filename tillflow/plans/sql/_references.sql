-- Every non-null reference in the tables, with the table that it points into.
WITH all_references (table_name, row_id, column_name, parent_id, parent) AS (
    SELECT 'order_detail', line_id, 'order_id', order_id, 'shop_orders' FROM order_detail
    UNION ALL SELECT 'bills', bill_id, 'order_id', order_id, 'shop_orders' FROM bills
    UNION ALL SELECT 'deliveries', delivery_id, 'order_id', order_id, 'shop_orders' FROM deliveries
    UNION ALL SELECT 'order_detail', line_id, 'product_id', product_id, 'products' FROM order_detail
    UNION ALL SELECT 'product_storage', stock_id, 'product_id', product_id, 'products' FROM product_storage
    UNION ALL SELECT 'customer_products', entry_id, 'product_id', product_id, 'products' FROM customer_products
    UNION ALL SELECT 'product_storage', stock_id, 'storage_id', storage_id, 'warehouses' FROM product_storage
    UNION ALL SELECT 'shop_orders', order_id, 'discount_order_id', discount_order_id, 'discounts' FROM shop_orders
    UNION ALL SELECT 'order_detail', line_id, 'discount_product_id', discount_product_id, 'discounts' FROM order_detail
    UNION ALL SELECT 'deliveries', delivery_id, 'delivery_discount', delivery_discount, 'discounts' FROM deliveries
    UNION ALL SELECT 'shop_orders', order_id, 'customer_id', customer_id, 'accounts' FROM shop_orders
    UNION ALL SELECT 'customer_products', entry_id, 'customer_id', customer_id, 'accounts' FROM customer_products
    UNION ALL SELECT 'shop_orders', order_id, 'employee_id', employee_id, 'accounts' FROM shop_orders
    UNION ALL SELECT 'warehouses', storage_id, 'manager_id', manager_id, 'accounts' FROM warehouses
)
SELECT * FROM all_references WHERE parent_id IS NOT NULL
