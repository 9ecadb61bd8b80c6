WITH texts AS (
    SELECT product_id, concat_ws(' ', product_name, description) AS text FROM @_valid_puts
    UNION ALL
    SELECT product_id, concat_ws(' ', product_name, description) FROM products ANTI JOIN @_valid_puts USING (product_id)
),
fresh AS (
    SELECT term, product_id, count(*) AS n
    FROM (SELECT product_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}_]{3,}')) AS term FROM texts)
    GROUP BY ALL
),
holders AS (SELECT term, count(*) AS n_holders FROM fresh GROUP BY ALL)
SELECT term, product_id, coalesce(tf, 0) AS old_tf, coalesce(n, 0) AS new_tf, coalesce(n_holders, 0) AS new_df
FROM @search_index_build FULL JOIN fresh USING (term, product_id) LEFT JOIN holders USING (term)
WHERE old_tf <> new_tf
