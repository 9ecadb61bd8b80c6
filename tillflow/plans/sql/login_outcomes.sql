SELECT request_id,
    CASE WHEN name_given IS NULL THEN 'missing_identifier' WHEN n_matches = 0 THEN 'unknown_user'
         WHEN user_id IS NULL THEN 'wrong_password' ELSE 'ok' END AS outcome,
    user_id, lower(accounts.user_role) AS user_role,
    lower(accounts.user_role) <> coalesce(nullif(lower(asked_role), ''), 'customer') AS role_mismatch
FROM @_logins LEFT JOIN accounts USING (user_id)
