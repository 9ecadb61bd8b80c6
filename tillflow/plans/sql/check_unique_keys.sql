WITH business_keys (table_name, key_value, row_id) AS (
    SELECT 'accounts', lower(username), user_id FROM accounts
    UNION ALL SELECT 'discounts', lower(discount_code), discount_id FROM discounts
    UNION ALL SELECT 'bills', lower(transaction_id), bill_id FROM bills
    UNION ALL SELECT 'order_detail', order_id || ',' || product_id, line_id FROM order_detail
    UNION ALL SELECT 'product_storage', product_id || ',' || storage_id, stock_id FROM product_storage
)
SELECT table_name, key_value, count(*) AS n_rows, min(row_id) AS first_id, max(row_id) AS last_id
FROM business_keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING n_rows > 1
