WITH uses AS (
    SELECT *,
        (SELECT count(*) FROM shop_orders WHERE discount_order_id = discount_id) AS order_uses,
        (SELECT count(*) FROM deliveries WHERE delivery_discount = discount_id) AS delivery_uses
    FROM discounts
)
SELECT discount_id, order_uses, delivery_uses, usagecount + order_uses + delivery_uses AS new_usagecount,
    new_usagecount >= usagelimit AS exhausted
FROM uses
