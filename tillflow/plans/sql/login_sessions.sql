SELECT request_id, 'session:' || nullif(token, '') AS session_key, ts + INTERVAL 180 SECOND AS expires_at,
    user_id, email, fullname, sex, role AS user_role,
    if(role = 'customer', coalesce(nullif(customer_info.address, ''), 'N/A'), NULL) AS address,
    if(role = 'customer', coalesce(customer_info.dob::VARCHAR, 'N/A'), NULL) AS dob,
    if(role = 'employee', coalesce(nullif(employee_info.department, ''), 'Unknown'), NULL) AS department,
    if(role = 'employee', coalesce(nullif(employee_info.internal_id, 0)::VARCHAR, 'N/A'), NULL) AS internal_id,
    if(role = 'admin', coalesce(nullif(admin_info.admin_level, ''), 'standard'), NULL) AS admin_level
FROM @_logins JOIN (SELECT *, lower(user_role) AS role FROM accounts) USING (user_id)
