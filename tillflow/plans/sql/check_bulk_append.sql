-- The export enforces primary keys and top-level NOT NULL, so these are checked only in the tables that gain rows.
WITH all_products AS (
    SELECT 'export' AS origin, product_id AS row_id, product_id, product_name, price, category_id FROM products
    UNION ALL SELECT 'call', call_id, product_id, product_args.product_name, amount, category_id
    FROM @_calls WHERE op = 'put_product'
), all_lines AS (
    SELECT 'export' AS origin, line_id AS row_id, line_id, order_id, quantity FROM order_detail
    UNION ALL SELECT 'call', call_id, line_id, order_id, quantity FROM @_calls WHERE op = 'insert_line'
), all_entries AS (
    SELECT 'export' AS origin, entry_id AS row_id, kind, customer_id, product_id, entry_date FROM customer_products
    UNION ALL SELECT 'call', call_id, if(op = 'add_review', 'review', 'cart'), user_id, product_id, ts
    FROM @_calls WHERE op IN ('add_review', 'add_to_cart')
), findings AS (
    SELECT 'products' AS table_name, origin, row_id, 'not_null' AS rule_name, unnest([
        if(product_id IS NULL, 'product_id', NULL), if(product_name IS NULL, 'product_name', NULL),
        if(price IS NULL, 'price', NULL), if(category_id IS NULL, 'category_id', NULL)]) AS column_name
    FROM all_products
    UNION ALL SELECT 'order_detail', origin, row_id, 'not_null', unnest([
        if(line_id IS NULL, 'line_id', NULL), if(order_id IS NULL, 'order_id', NULL),
        if(quantity IS NULL, 'quantity', NULL)])
    FROM all_lines
    UNION ALL SELECT 'customer_products', origin, row_id, 'not_null', unnest([
        if(customer_id IS NULL, 'customer_id', NULL), if(product_id IS NULL, 'product_id', NULL),
        if(entry_date IS NULL AND kind IN ('review', 'cart'), 'entry_date', NULL)])
    FROM all_entries
    UNION ALL SELECT 'accounts', 'export', user_id, 'not_null', unnest([
        if(employee_info.department IS NULL, 'department', NULL),
        if(employee_info.hire_date IS NULL, 'hire_date', NULL),
        if(employee_info.internal_id IS NULL, 'internal_id', NULL)])
    FROM accounts WHERE employee_info IS NOT NULL
    UNION ALL SELECT 'accounts', 'export', user_id, 'not_null', unnest([
        if(admin_info.admin_level IS NULL, 'admin_level', NULL),
        if(admin_info.granted_date IS NULL, 'granted_date', NULL)])
    FROM accounts WHERE admin_info IS NOT NULL
    UNION ALL SELECT 'products', origin, row_id, 'primary_key', 'product_id' FROM all_products
    QUALIFY count(product_id) OVER (PARTITION BY product_id) > 1
    UNION ALL SELECT 'order_detail', origin, row_id, 'primary_key', 'line_id' FROM all_lines
    QUALIFY count(line_id) OVER (PARTITION BY line_id) > 1
    UNION ALL SELECT 'customer_products', origin, row_id, 'unique', 'product_id' FROM all_entries
    WHERE customer_id IS NOT NULL QUALIFY count(product_id) OVER (PARTITION BY kind, customer_id, product_id) > 1
    UNION ALL SELECT 'products', origin, row_id, 'foreign_key', 'category_id' FROM all_products
    ANTI JOIN categories USING (category_id) WHERE category_id IS NOT NULL
    UNION ALL SELECT 'discounts', 'export', discount_id, 'foreign_key', 'category_id' FROM discounts
    ANTI JOIN categories USING (category_id) WHERE category_id IS NOT NULL
)
SELECT * FROM findings WHERE column_name IS NOT NULL
