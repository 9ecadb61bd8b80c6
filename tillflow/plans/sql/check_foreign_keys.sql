SELECT table_name, row_id, column_name, r.parent_id AS missing_id
FROM @_references r
LEFT JOIN @_parents p ON p.parent = r.parent AND p.parent_id = r.parent_id
LEFT JOIN accounts ON user_id = r.parent_id
WHERE p.parent_id IS NULL
    OR column_name = 'customer_id' AND customer_info IS NULL
    OR column_name IN ('employee_id', 'manager_id') AND employee_info IS NULL
