WITH tokens AS (
    SELECT search_text, unnest(regexp_extract_all(' ' || lower(search_text), '( [+-])?[\p{L}\p{Nd}_]{3,}')) AS token
    FROM app_requests WHERE op = 'search_boolean'
),
words AS (
    SELECT search_text, ltrim(token, ' +-') AS term, bool_or(token LIKE ' +%') AS must,
        bool_or(token LIKE ' -%') AS must_not
    FROM tokens GROUP BY ALL
),
counted AS (SELECT *, count(*) FILTER (must) OVER (PARTITION BY search_text) AS n_must FROM words)
SELECT search_text, product_id, sum(weight) AS score
FROM counted JOIN @_weighted_postings USING (term)
GROUP BY search_text, product_id, n_must HAVING count(*) FILTER (must) = n_must AND NOT bool_or(must_not)
