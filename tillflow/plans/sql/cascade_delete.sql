WITH categories AS (SELECT category_id FROM db_calls WHERE op = 'delete_category'),
named (parent, parent_id) AS (
    SELECT 'accounts', user_id FROM db_calls WHERE op = 'delete_user'
    UNION SELECT 'shop_orders', order_id FROM db_calls WHERE op = 'delete_order'
    UNION SELECT 'products', product_id FROM db_calls WHERE op = 'delete_product'
    UNION SELECT 'discounts', discount_id FROM db_calls WHERE op = 'delete_discount'
    UNION SELECT 'products', product_id FROM products SEMI JOIN categories USING (category_id)
    UNION SELECT 'discounts', discount_id FROM discounts SEMI JOIN categories USING (category_id)
),
known AS (SELECT * FROM named SEMI JOIN @_parents USING (parent, parent_id)),
reached AS (SELECT * FROM @_references JOIN known USING (parent, parent_id)),
blocked AS (
    SELECT DISTINCT parent, parent_id FROM reached
    WHERE table_name IN ('bills', 'warehouses') OR table_name = 'shop_orders' AND column_name = 'customer_id'
),
children AS (SELECT * FROM reached ANTI JOIN blocked USING (parent, parent_id)),
deleted (table_name, row_id) AS (
    (SELECT * FROM known EXCEPT SELECT * FROM blocked)
    UNION
    SELECT table_name, row_id FROM children
    WHERE table_name IN ('product_storage', 'customer_products') OR column_name = 'order_id'
)
SELECT table_name, row_id, 'deleted' AS effect, '' AS column_name FROM deleted
UNION ALL SELECT parent, parent_id, 'blocked', '' FROM blocked
UNION ALL SELECT table_name, row_id, 'nulled', column_name FROM children ANTI JOIN deleted USING (table_name, row_id)
