-- Every enum value in the tables, beside its enum.
WITH enum_values (table_name, row_id, column_name, stored, listed) AS (
    SELECT 'accounts', user_id, 'user_role', user_role, ['Customer', 'Employee', 'Admin'] FROM accounts
    UNION ALL SELECT 'accounts', user_id, 'sex', sex, ['Female', 'Male', 'Other'] FROM accounts
    UNION ALL SELECT 'accounts', user_id, 'department', employee_info.department,
        ['sales', 'support', 'warehouse', 'IT', 'finance'] FROM accounts
    UNION ALL SELECT 'accounts', user_id, 'admin_level', admin_info.admin_level,
        ['super_admin', 'moderator', 'support'] FROM accounts
    UNION ALL SELECT 'shop_orders', order_id, 'status', status, ['delivered', 'received', 'processing'] FROM shop_orders
    UNION ALL SELECT 'bills', bill_id, 'status', status, ['pending', 'paid', 'canceled', 'refunded'] FROM bills
    UNION ALL SELECT 'bills', bill_id, 'payment_method', payment_method,
        ['credit_card', 'paypal', 'bank_transfer', 'cash_on_delivery'] FROM bills
    UNION ALL SELECT 'deliveries', delivery_id, 'carrier', carrier,
        ['GHTK', 'J&T Express', 'Ninja Van', 'VNPost', 'Shopee Express'] FROM deliveries
    UNION ALL SELECT 'discounts', discount_id, 'type_discount', type_discount,
        ['Discount on order', 'Discount on delivery', 'Discount on categories'] FROM discounts
)
SELECT * FROM enum_values WHERE stored IS NOT NULL
