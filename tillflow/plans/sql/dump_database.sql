SELECT 'user' AS table_name, count(*) AS n_rows FROM accounts
UNION ALL SELECT 'customers', count(customer_info) FROM accounts
UNION ALL SELECT 'employee', count(employee_info) FROM accounts
UNION ALL SELECT 'admin', count(admin_info) FROM accounts
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'storage', count(*) FROM warehouses
UNION ALL SELECT 'product_storage', count(*) FROM product_storage
UNION ALL SELECT 'discount', count(*) FROM discounts
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_detail', count(*) FROM order_detail
UNION ALL SELECT 'bill', count(*) FROM bills
UNION ALL SELECT 'delivery', count(*) FROM deliveries
UNION ALL SELECT 'reviews', count(*) FROM customer_products WHERE kind = 'review'
UNION ALL SELECT 'wish_list', count(*) FROM customer_products WHERE kind = 'wish'
UNION ALL SELECT 'shopping_cart', count(*) FROM customer_products WHERE kind = 'cart'
UNION ALL SELECT 'categories', count(*) FROM categories
