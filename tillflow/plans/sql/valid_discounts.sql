SELECT discount_id, discount_code, code_type AS type_discount, category_id, min_value_apply, max_discount, end_date,
    usagelimit - usagecount AS uses_left
FROM @_open_codes
WHERE TIMESTAMP '2025-01-01' BETWEEN start_date AND end_date
