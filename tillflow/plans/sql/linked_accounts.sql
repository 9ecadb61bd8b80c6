WITH RECURSIVE held AS (
    SELECT user_id, 'email' AS kind, lower(trim(email, ' ')) AS text FROM accounts
    UNION ALL SELECT user_id, 'address', lower(trim(customer_info.address, ' ')) FROM accounts
),
links AS (SELECT a.user_id, b.user_id AS other FROM held a JOIN held b USING (kind, text) WHERE text <> ''),
reach (user_id, reached) AS (
    SELECT user_id, user_id FROM accounts
    UNION SELECT reach.user_id, other FROM reach JOIN links ON links.user_id = reached
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
