WITH RECURSIVE asked AS (SELECT * FROM @_requests WHERE op = 'trending'),
builds (built_at) AS (
    SELECT min(ts) FROM asked
    UNION ALL
    SELECT (SELECT min(ts) FROM asked WHERE ts >= built_at + INTERVAL 3600 SECOND) FROM builds
    WHERE built_at IS NOT NULL
)
SELECT request_id, position, r.product_id, product_name, price, sales_count, built_at
FROM asked ASOF JOIN builds ON ts >= built_at JOIN @_ranking r ON position <= coalesce(quantity, 10)
