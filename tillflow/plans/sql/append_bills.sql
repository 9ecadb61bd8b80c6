WITH members AS (
    SELECT call_id,
        any_value(text) FILTER (key = 'transaction_id') AS transaction_id,
        any_value(text) FILTER (key = 'due_date') AS due,
        any_value(lower(text)) FILTER (key = 'status') AS bill_status,
        if(bool_or(key = 'payment_method'), any_value(lower(text)) FILTER (key = 'payment_method'),
        'cash_on_delivery') AS method,
        bool_or(key IN ('transaction_id', 'due_date', 'status', 'payment_method')
            AND json_kind NOT IN ('VARCHAR', 'NULL')) AS mistyped
    FROM @_json_members GROUP BY ALL
),
checked AS (
    SELECT *,
        CASE
            WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN transaction_id IS NULL OR due IS NULL THEN 'missing_value'
            WHEN mistyped OR length(transaction_id) > 255
                OR strftime(try_cast(due AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM due
                OR bill_status NOT IN ('pending', 'paid', 'canceled', 'refunded')
                OR method NOT IN ('credit_card', 'paypal', 'bank_transfer', 'cash_on_delivery') THEN 'bad_value'
            WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order'
            WHEN lower(transaction_id) IN (SELECT lower(transaction_id) FROM bills) THEN 'duplicate'
        END AS flaw
    FROM @_calls LEFT JOIN members USING (call_id) WHERE op = 'insert_bill'
),
inserted AS (
    SELECT call_id, (SELECT coalesce(max(bill_id), 0) FROM bills) + row_number() OVER (ORDER BY ts, call_id) AS bill_id,
        transaction_id, ts AS create_date, try_cast(due AS TIMESTAMP) AS due_date, bill_status AS status,
        method AS payment_method
    FROM (SELECT DISTINCT ON (lower(transaction_id)) * FROM checked WHERE flaw IS NULL ORDER BY ts, call_id)
)
SELECT call_id, coalesce(flaw, if(bill_id IS NULL, 'duplicate', 'inserted')) AS outcome, inserted.* EXCLUDE (call_id)
FROM checked LEFT JOIN inserted USING (call_id)
