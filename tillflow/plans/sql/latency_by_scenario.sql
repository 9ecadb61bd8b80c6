SELECT scenario,
    coalesce(array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(replace(scenario, '_', ' '), '\p{L}+|\P{L}+')],
        ''
    ), '') AS label,
    count(*) AS n_requests, count(*) FILTER (isfinite(elapsed_s)) AS n_timed,
    coalesce(avg(elapsed_s) FILTER (isfinite(elapsed_s)), 0) AS mean_seconds
FROM @_requests WHERE scenario IS NOT NULL GROUP BY scenario
