SELECT order_id, status, coalesce(obstacle, 'ready') AS finding, n_bills, n_deliveries
FROM @_order_guard
WHERE status IN ('delivered', 'received') AND obstacle IS NOT NULL OR status = 'processing' AND obstacle IS NULL
