WITH RECURSIVE calls AS (
    SELECT call_id, order_id, lower(c.status) AS wanted, g.status AS stored, obstacle,
        row_number() OVER (PARTITION BY order_id ORDER BY ts, call_id) AS turn
    FROM @_calls c LEFT JOIN @_order_guard g USING (order_id) WHERE op = 'set_status'
),
applied (turn, call_id, order_id, outcome, status_before, status_after) AS (
    SELECT 0::BIGINT, NULL::BIGINT, order_id, '', '', stored FROM calls WHERE turn = 1
    UNION ALL
    SELECT c.turn, c.call_id, c.order_id,
        CASE WHEN stored IS NULL THEN 'unknown_order'
             WHEN wanted IS NULL OR wanted NOT IN ('delivered', 'received', 'processing') THEN 'bad_status'
             WHEN wanted = a.status_after THEN 'unchanged'
             WHEN wanted <> 'processing' AND obstacle IS NOT NULL THEN obstacle ELSE 'changed' END AS verdict,
        a.status_after, if(verdict = 'changed', wanted, a.status_after)
    FROM applied a JOIN calls c ON c.order_id IS NOT DISTINCT FROM a.order_id AND c.turn = a.turn + 1
)
SELECT * EXCLUDE (turn) FROM applied WHERE turn > 0
