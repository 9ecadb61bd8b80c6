WITH events AS (
    SELECT r.token, r.ts, r.request_id, r.op, l.user_id
    FROM @_requests r LEFT JOIN @_logins l USING (request_id)
    WHERE r.token <> '' AND r.logged_at <= r.ts + INTERVAL 1 HOUR
        AND (r.op IN ('lookup', 'logout') OR l.user_id IS NOT NULL)
),
spans AS (
    SELECT *, ts + INTERVAL 180 SECOND AS expires_at, lead(ts) OVER by_token AS next_ts,
        lead(request_id) OVER by_token AS next_id, lead(op) OVER by_token AS next_op
    FROM events WHERE op <> 'lookup'
    WINDOW by_token AS (PARTITION BY token ORDER BY ts, request_id)
)
SELECT request_id, user_id, ts AS opened_at, least(next_ts, expires_at) AS ended_at,
    CASE WHEN next_ts < expires_at THEN if(next_op = 'logout', 'logout', 'replaced') ELSE 'expired' END AS end_reason,
    (
        SELECT count(*) FROM events e
        WHERE e.op = 'lookup' AND e.token = s.token AND e.ts < expires_at
            AND (e.ts, e.request_id) > (s.ts, s.request_id)
            AND (next_ts IS NULL OR (e.ts, e.request_id) < (next_ts, next_id))
    ) AS n_lookups
FROM spans s WHERE op = 'login'
