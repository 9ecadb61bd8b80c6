WITH items AS (SELECT DISTINCT order_id, product_id FROM @_sold_lines WHERE product_id IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items)
SELECT a.product_id, row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC,
    b.product_id)::INT AS position,
    b.product_id AS partner_id, count(*) AS n_together, count(*) / a.baskets AS confidence,
    confidence / (b.baskets / (SELECT count(DISTINCT order_id) FROM items)) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 2
QUALIFY position <= 5
