WITH checks (table_name, row_id, column_name, rule_name, broken) AS (
    SELECT 'accounts', user_id, 'username', 'length', length(username) > 30 FROM accounts
    UNION ALL SELECT 'accounts', user_id, 'fullname', 'length', length(fullname) > 30 FROM accounts
    UNION ALL SELECT 'accounts', user_id, 'email', 'length', length(email) > 30 FROM accounts
    UNION ALL SELECT 'accounts', user_id, 'password_hashed', 'length', length(password_hashed) > 60 FROM accounts
    UNION ALL SELECT 'accounts', user_id, 'address', 'length', length(customer_info.address) > 255 FROM accounts
    UNION ALL SELECT 'products', product_id, 'product_name', 'length', length(product_name) > 255 FROM products
    UNION ALL SELECT 'warehouses', storage_id, 'city', 'length', length(city) > 255 FROM warehouses
    UNION ALL SELECT 'bills', bill_id, 'transaction_id', 'length', length(transaction_id) > 255 FROM bills
    UNION ALL SELECT 'deliveries', delivery_id, 'shipping_address', 'length', length(shipping_address) > 100
    FROM deliveries
    UNION ALL SELECT 'discounts', discount_id, 'discount_code', 'length', length(discount_code) > 10 FROM discounts
    UNION ALL SELECT 'customer_products', entry_id, 'rating', 'check', rating NOT BETWEEN 1 AND 5 FROM customer_products
    UNION ALL SELECT 'customer_products', entry_id, 'quantity', 'check', quantity <= 0 FROM customer_products
    UNION ALL SELECT 'order_detail', line_id, 'quantity', 'check', quantity <= 0 FROM order_detail
    UNION ALL SELECT 'warehouses', storage_id, 'capacity', 'check', capacity <= 0 FROM warehouses
    UNION ALL SELECT 'products', product_id, 'price', 'check', price < 0 FROM products
    UNION ALL SELECT 'accounts', user_id, 'loyalty_points', 'check', customer_info.loyalty_points < 0 FROM accounts
    UNION ALL SELECT 'product_storage', stock_id, 'inventory', 'check', inventory < 0 FROM product_storage
    UNION ALL SELECT 'deliveries', delivery_id, 'price_delivery', 'check', price_delivery < 0 FROM deliveries
    UNION ALL SELECT 'discounts', discount_id, 'min_value_apply', 'check', min_value_apply < 0 FROM discounts
    UNION ALL SELECT 'discounts', discount_id, 'max_discount', 'check', max_discount < 0 FROM discounts
    UNION ALL SELECT table_name, row_id, column_name, 'enum', lower(stored) NOT IN [lower(x) FOR x IN listed]
        FROM @_enum_values
)
SELECT * EXCLUDE (broken) FROM checks WHERE broken
