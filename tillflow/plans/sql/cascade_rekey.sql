WITH named (parent, parent_id, new_id) AS (
    SELECT 'accounts', user_id, new_user_id FROM @_calls WHERE op = 'rekey_user'
    UNION ALL SELECT 'shop_orders', order_id, new_order_id FROM @_calls WHERE op = 'rekey_order'
    UNION ALL SELECT 'products', product_id, new_product_id FROM @_calls WHERE op = 'rekey_product'
    UNION ALL SELECT 'discounts', discount_id, new_discount_id FROM @_calls WHERE op = 'rekey_discount'
),
id_columns (parent, column_name) AS (
    VALUES ('accounts', 'user_id'), ('shop_orders', 'order_id'), ('products', 'product_id'),
        ('discounts', 'discount_id')
),
remaining AS (
    SELECT *,
        parent = 'accounts' AND parent_id
            IN (SELECT customer_id FROM shop_orders UNION SELECT manager_id FROM warehouses) AS blocked
    FROM named n SEMI JOIN @_parents USING (parent, parent_id)
    WHERE new_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM @_parents p
    WHERE p.parent = n.parent AND p.parent_id = new_id)
    QUALIFY count(*) OVER (PARTITION BY parent, parent_id) = 1 AND count(*) OVER (PARTITION BY parent, new_id) = 1
)
SELECT parent AS table_name, parent_id AS row_id, column_name, if(blocked, 'blocked', 'rekeyed') AS effect,
    if(blocked, NULL, new_id) AS new_value
FROM remaining JOIN id_columns USING (parent)
UNION ALL
SELECT table_name, row_id, column_name,
    if(column_name LIKE 'discount%' OR table_name = 'order_detail' AND parent = 'products', 'nulled',
    'rekeyed') AS effect,
    if(effect = 'rekeyed', new_id, NULL)
FROM @_references JOIN remaining USING (parent, parent_id) WHERE NOT blocked
