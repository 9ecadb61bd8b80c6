WITH firsts AS (
    SELECT * FROM @_logins WHERE user_id IS NOT NULL AND token <> ''
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY ts, request_id) = 1
),
inside AS (
    SELECT r.* FROM app_requests r JOIN firsts f USING (token)
    WHERE (r.ts, r.request_id) > (f.ts, f.request_id) AND r.ts < f.ts + INTERVAL 180 SECOND
),
adders AS (SELECT token FROM inside WHERE op = 'cart_add'),
buyers AS (
    SELECT token FROM inside a JOIN inside c USING (token)
    WHERE a.op = 'cart_add' AND c.op = 'checkout' AND (a.ts, a.request_id) < (c.ts, c.request_id)
)
SELECT ts::DATE AS login_day, count(*) AS n_sessions, count(*) FILTER (token IN (FROM adders)) AS n_with_add,
    count(*) FILTER (token IN (FROM buyers)) AS n_with_checkout, avg((token IN (FROM buyers))::INT) AS conversion
FROM firsts GROUP BY login_day
