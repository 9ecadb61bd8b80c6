WITH words AS (
    SELECT DISTINCT search_text, unnest(regexp_extract_all(lower(search_text), '[\p{L}\p{Nd}_]{3,}')) AS term
    FROM app_requests WHERE op = 'search'
)
SELECT search_text, product_id,
    row_number() OVER (PARTITION BY search_text ORDER BY round(sum(weight), 6) DESC, product_id) AS position,
    sum(weight) AS score
FROM words JOIN @_weighted_postings USING (term) GROUP BY search_text, product_id
