SELECT request_id,
    CASE WHEN coalesce(token, '') = '' THEN 'invalid_token' WHEN NOT logged_out AND ts < expires_at THEN 'success'
         ELSE 'not_found' END AS outcome,
    if(outcome = 'success', login_id, NULL) AS login_request_id, if(outcome = 'success', u.user_id, NULL) AS user_id,
    if(outcome = 'success', (epoch_us(ts) - epoch_us(login_ts)) // 1000, NULL) AS session_ms
FROM @_token_uses u WHERE op = 'logout'
