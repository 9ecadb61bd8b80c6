SELECT date_trunc('hour', logged_at) AS hour_start, op, count(*) AS n_timed, avg(elapsed_s) AS mean_seconds,
    max(elapsed_s) AS max_seconds
FROM @_requests WHERE op IN ('login', 'lookup', 'logout') AND isfinite(elapsed_s) GROUP BY ALL
