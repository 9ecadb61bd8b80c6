-- Every row that a reference can point at.
SELECT 'accounts' AS parent, user_id AS parent_id FROM accounts
UNION ALL SELECT 'products', product_id FROM products
UNION ALL SELECT 'shop_orders', order_id FROM shop_orders
UNION ALL SELECT 'discounts', discount_id FROM discounts
UNION ALL SELECT 'warehouses', storage_id FROM warehouses
