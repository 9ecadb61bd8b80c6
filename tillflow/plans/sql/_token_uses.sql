-- Each lookup and logout with its token's latest good login, and whether a logout ended that session before.
WITH uses AS (
    SELECT r.request_id, r.ts, r.op, r.token, l.request_id AS login_id, l.ts AS login_ts, l.user_id
    FROM @_requests r
    LEFT JOIN @_logins l
        ON l.token = r.token AND l.token <> '' AND l.user_id IS NOT NULL AND (l.ts, l.request_id) < (r.ts, r.request_id)
    WHERE r.op IN ('lookup', 'logout')
    QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY l.ts DESC, l.request_id DESC) = 1
)
SELECT *,
    login_ts + INTERVAL 180 SECOND AS expires_at,
    EXISTS (
        SELECT 1 FROM uses o
        WHERE o.op = 'logout' AND o.login_id = u.login_id AND (o.ts, o.request_id) < (u.ts, u.request_id)
            AND o.ts < o.login_ts + INTERVAL 180 SECOND
    ) AS logged_out
FROM uses u
