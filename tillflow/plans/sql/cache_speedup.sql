WITH timed AS (
    SELECT op, elapsed_s, row_number() OVER (PARTITION BY op ORDER BY ts, request_id) AS n
    FROM @_requests WHERE isfinite(elapsed_s)
)
SELECT count(*) AS n_pairs, avg(login.elapsed_s) AS mean_login, avg(lookup.elapsed_s) AS mean_cache,
    avg(login.elapsed_s / lookup.elapsed_s) FILTER (lookup.elapsed_s > 0) AS mean_speedup
FROM timed login JOIN timed lookup USING (n) WHERE login.op = 'login' AND lookup.op = 'lookup'
