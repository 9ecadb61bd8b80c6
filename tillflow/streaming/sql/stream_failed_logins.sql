WITH attempts AS (
    SELECT name_given AS identifier, user_id,
        time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM @_logins WHERE name_given IS NOT NULL AND logged_at <= ts + INTERVAL 1 HOUR
)
SELECT identifier, window_start, count(*) - count(user_id) AS n_failed, count(user_id) AS n_succeeded
FROM attempts GROUP BY ALL HAVING n_failed >= 5
