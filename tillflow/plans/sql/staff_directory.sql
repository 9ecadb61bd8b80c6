SELECT user_id, username, fullname, 'Employee' AS user_role, created_date, updated_date, unnest(employee_info)
FROM accounts WHERE lower(accounts.user_role) = 'employee' AND employee_info IS NOT NULL
UNION ALL BY NAME
SELECT user_id, username, fullname, 'Admin' AS user_role, created_date, updated_date, unnest(admin_info)
FROM accounts WHERE lower(accounts.user_role) = 'admin' AND admin_info IS NOT NULL
