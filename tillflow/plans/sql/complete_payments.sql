WITH billing AS (
    SELECT order_id, count(*) AS n_bills, min(bill_id) AS only_bill, min(lower(status)) AS bill_status FROM bills
    GROUP BY ALL
),
judged AS (
    SELECT call_id, ts, order_id, only_bill,
        CASE WHEN n_bills IS NULL THEN 'no_bill' WHEN n_bills > 1 THEN 'multiple_bills'
             WHEN bill_status = 'paid' THEN 'already_paid' WHEN bill_status IN ('canceled', 'refunded')
                 THEN 'not_payable'
             WHEN row_number() OVER (PARTITION BY order_id ORDER BY ts, call_id) > 1 THEN 'already_paid'
             ELSE 'paid' END AS outcome
    FROM @_calls LEFT JOIN billing USING (order_id) WHERE op = 'complete_payment'
)
SELECT call_id, outcome, if(outcome = 'paid', only_bill, NULL) AS bill_id, if(outcome = 'paid', ts, NULL) AS paid_date,
    CASE WHEN outcome <> 'paid' THEN NULL WHEN status IS NULL THEN 'unknown_order'
         WHEN status = 'received' THEN 'already_received' WHEN n_deliveries = 0 THEN 'no_delivery'
         WHEN arrived IS NULL THEN 'undelivered' ELSE 'received' END AS order_result
FROM judged LEFT JOIN @_order_guard USING (order_id)
