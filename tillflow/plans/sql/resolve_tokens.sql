SELECT request_id,
    CASE WHEN coalesce(token, '') = '' THEN 'invalid_token' WHEN login_id IS NULL THEN 'unknown'
         WHEN logged_out THEN 'logged_out' WHEN ts >= u.expires_at THEN 'expired' ELSE 'found' END AS outcome,
    if(outcome = 'found', u.user_id, NULL) AS user_id, if(outcome = 'found', u.expires_at, NULL) AS expires_at
FROM @_token_uses u WHERE op = 'lookup'
