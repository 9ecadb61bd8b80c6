SELECT 'csv' AS file_format, * FROM products UNION ALL SELECT 'json', * FROM products
