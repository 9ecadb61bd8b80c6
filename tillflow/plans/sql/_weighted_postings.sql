-- What each posting adds to a search score.
SELECT term, product_id, tf * log10(n_products / df) ^ 2 AS weight FROM @search_index_build
