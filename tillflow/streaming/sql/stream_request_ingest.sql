SELECT date_trunc('hour', ts) AS hour_start,
    CASE WHEN r.op IN ('login', 'lookup', 'logout', 'cart_add', 'cart_remove', 'cart_read', 'cart_load', 'cart_sync',
        'checkout', 'search', 'search_boolean', 'trending') THEN r.op ELSE 'unknown' END AS op,
    count(*) AS n_requests, count(*) FILTER (logged_at > ts + INTERVAL 1 HOUR) AS n_late,
    count(DISTINCT customer_id) AS n_customers
FROM @_requests r GROUP BY ALL
