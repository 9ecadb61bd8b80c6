WITH states AS (
    SELECT user_id, TIMESTAMP '-infinity' AS ts, NULL AS call_id, fullname, email FROM accounts
    UNION ALL
    SELECT user_id, ts, call_id, user_args.fullname, user_args.email FROM @_calls
    WHERE op = 'update_user' AND greatest(length(user_args.fullname), length(user_args.email), 0) <= 30
),
filled AS (
    SELECT user_id, ts, call_id,
        [last(fullname IGNORE NULLS) OVER so_far, last(email IGNORE NULLS) OVER so_far] AS profile
    FROM states WINDOW so_far AS (PARTITION BY user_id ORDER BY ts, call_id)
),
compared AS (SELECT *, profile <> lag(profile) OVER (PARTITION BY user_id ORDER BY ts, call_id) AS changed FROM filled)
SELECT user_id, last(profile[1] ORDER BY ts, call_id) AS fullname, last(profile[2] ORDER BY ts, call_id) AS email,
    coalesce(max(ts) FILTER (changed), any_value(accounts.updated_date)) AS updated_date,
    count(*) FILTER (changed) AS n_changes
FROM accounts JOIN compared USING (user_id)
GROUP BY user_id
