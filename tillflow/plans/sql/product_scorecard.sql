WITH purchases AS (
    SELECT product_id, customer_id, sum(quantity) AS units
    FROM order_detail JOIN shop_orders USING (order_id) WHERE lower(status) IN ('delivered', 'received') GROUP BY ALL
),
sales AS (SELECT product_id, sum(units) AS sold, count(*) AS buyers FROM purchases GROUP BY ALL),
opinions AS (
    SELECT *, units IS NOT NULL AS bought FROM customer_products LEFT JOIN purchases USING (product_id, customer_id)
)
SELECT product_id, coalesce(sold, 0)::BIGINT AS units_sold, coalesce(buyers, 0) AS n_buyers,
    count(*) FILTER (kind = 'review') AS n_reviews, count(*) FILTER (kind = 'review' AND bought) AS n_verified,
    avg(rating) FILTER (kind = 'review' AND rating BETWEEN 1 AND 5) AS mean_rating,
    count(*) FILTER (kind = 'wish') AS n_wishes, count(*) FILTER (kind = 'wish' AND bought) AS n_wishes_bought,
    coalesce(sum(quantity) FILTER (kind = 'cart'), 0)::BIGINT AS cart_units
FROM products LEFT JOIN sales USING (product_id) LEFT JOIN opinions USING (product_id) GROUP BY ALL
