-- The 100 best sellers.
SELECT product_id, product_name, price, description, sum(quantity)::BIGINT AS sales_count,
    row_number() OVER (ORDER BY sum(quantity) DESC, product_id)::INT AS position
FROM @_sold_lines JOIN products USING (product_id)
GROUP BY product_id, product_name, price, description
QUALIFY position <= 100
