WITH calls AS (SELECT call_id, ts, unnest(user_args) FROM @_calls WHERE op = 'create_user'),
checked AS (
    SELECT call_id, ts, lower(username) AS name, lower(user_role) AS role,
        CASE
            WHEN coalesce(username, '') = '' THEN 'missing_username'
            WHEN coalesce(password_hashed, '') = '' THEN 'missing_password'
            WHEN coalesce(fullname, '') = '' THEN 'missing_fullname'
            WHEN coalesce(email, '') = '' THEN 'missing_email'
            WHEN lower(username) IN (SELECT lower(username) FROM accounts) THEN 'username_taken'
        END AS early,
        CASE
            WHEN role IS NULL OR role NOT IN ('customer', 'employee', 'admin') THEN 'bad_role'
            WHEN role = 'customer' AND dob IS NULL
                OR role = 'employee' AND (department IS NULL OR internal_id IS NULL OR hire_date IS NULL)
                OR role = 'admin' AND (admin_level IS NULL OR granted_date IS NULL) THEN 'missing_role_field'
            WHEN greatest(length(username), length(fullname), length(email)) > 30 OR length(password_hashed) > 60
                OR sex IS NULL OR lower(sex) NOT IN ('female', 'male', 'other')
                OR role = 'customer' AND length(address) > 255
                OR role = 'employee' AND lower(department) NOT IN ('sales', 'support', 'warehouse', 'it', 'finance')
                OR role = 'admin' AND lower(admin_level) NOT IN ('super_admin', 'moderator', 'support') THEN 'bad_value'
        END AS flaw
    FROM calls
),
judged AS (
    SELECT *, coalesce(early, if(bool_or(early IS NULL AND flaw IS NULL) OVER earlier, 'username_taken', flaw),
        'created') AS outcome
    FROM checked
    WINDOW earlier AS (PARTITION BY name ORDER BY ts, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT call_id, outcome,
    CASE WHEN outcome = 'created' THEN (SELECT coalesce(max(user_id), 0) FROM accounts)
        + row_number() OVER (PARTITION BY outcome ORDER BY ts, call_id) END AS user_id,
    CASE WHEN outcome = 'created' THEN upper(role[1]) || role[2:] END AS user_role
FROM judged
