-- Each login with the account that it gets into, and the number of accounts that its identifiers match.
WITH attempts AS (
    SELECT *,
        lower(coalesce(nullif(username, ''), nullif(email, ''))) AS name_given,
        lower(coalesce(nullif(email, ''), nullif(username, ''))) AS email_given
    FROM @_requests WHERE op = 'login'
),
matches AS (
    SELECT request_id, a.user_id, a.password_hashed = t.password_hashed AS fits
    FROM attempts t JOIN accounts a ON lower(a.username) = name_given
    UNION ALL
    SELECT request_id, a.user_id, a.password_hashed = t.password_hashed
    FROM attempts t JOIN accounts a ON lower(a.email) = email_given
)
SELECT request_id, ts, logged_at, token, asked_role, name_given,
    count(user_id) AS n_matches, min(user_id) FILTER (fits) AS user_id
FROM attempts LEFT JOIN matches USING (request_id)
GROUP BY ALL
