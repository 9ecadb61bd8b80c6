SELECT user_id, email, fullname, sex, lower(user_role) AS user_role,
    CASE
        WHEN lower(user_role) = 'customer' AND customer_info IS NOT NULL
            THEN json_object('dob', customer_info.dob, 'address', customer_info.address)
        WHEN lower(user_role) = 'employee' AND employee_info IS NOT NULL
            THEN json_object('department', employee_info.department, 'internal_id', employee_info.internal_id)
        WHEN lower(user_role) = 'admin' AND admin_info IS NOT NULL
            THEN json_object('admin_level', admin_info.admin_level)
    END::VARCHAR AS extra_info
FROM accounts
