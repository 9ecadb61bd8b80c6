WITH occurrences AS (
    SELECT product_id,
        unnest(regexp_extract_all(lower(product_name || ' ' || coalesce(description, '')), '[\p{L}\p{Nd}_]+')) AS term
    FROM products
)
SELECT term, product_id, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
    (SELECT count(*) FROM products) AS n_products
FROM occurrences WHERE length(term) >= 3 GROUP BY term, product_id
