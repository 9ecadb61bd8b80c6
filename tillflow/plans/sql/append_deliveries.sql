WITH carriers (spelling) AS (VALUES ('GHTK'), ('J&T Express'), ('Ninja Van'), ('VNPost'), ('Shopee Express')),
members AS (
    SELECT call_id,
        any_value(text) FILTER (key = 'shipping_address') AS address,
        any_value(text) FILTER (key = 'price_delivery') AS fee,
        any_value(text) FILTER (key = 'estimated_date') AS estimate,
        if(bool_or(key = 'carrier'), any_value(text) FILTER (key = 'carrier'), 'GHTK') AS carrier_given,
        bool_or(key IN ('shipping_address', 'estimated_date', 'carrier') AND json_kind NOT IN ('VARCHAR', 'NULL')
            OR key = 'price_delivery' AND json_kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS mistyped
    FROM @_json_members GROUP BY ALL
),
judged AS (
    SELECT *,
        CASE
            WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN address IS NULL OR fee IS NULL THEN 'missing_value'
            WHEN mistyped OR length(address) > 100 OR try_cast(fee AS DOUBLE) NOT BETWEEN 0 AND 99999999.99
                OR strftime(try_cast(estimate AS DATE), '%Y-%m-%d') IS DISTINCT FROM estimate
                OR carrier_given IS NOT NULL AND spelling IS NULL THEN 'bad_value'
            WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order'
            WHEN discount_id IS NOT NULL AND discount_id NOT IN (SELECT discount_id FROM discounts)
                THEN 'unknown_discount'
            ELSE 'inserted'
        END AS outcome
    FROM @_calls LEFT JOIN members USING (call_id) LEFT JOIN carriers ON lower(spelling) = lower(carrier_given)
    WHERE op = 'insert_delivery'
),
inserted AS (
    SELECT call_id,
        (SELECT coalesce(max(delivery_id), 0)
        FROM deliveries) + row_number() OVER (ORDER BY ts, call_id) AS delivery_id,
        spelling AS carrier, try_cast(estimate AS DATE) AS estimated_date,
        try_cast(fee AS DECIMAL(10, 2)) AS price_delivery,
        discounts.usagecount + row_number() OVER (PARTITION BY discount_id ORDER BY ts, call_id) AS usagecount
    FROM judged LEFT JOIN discounts USING (discount_id) WHERE outcome = 'inserted'
)
SELECT call_id, outcome, inserted.* EXCLUDE (call_id) FROM judged LEFT JOIN inserted USING (call_id)
