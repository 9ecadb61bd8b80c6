WITH weekly AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, category_id, product_id, sum(quantity)::BIGINT AS units
    FROM @_sold_lines JOIN products USING (product_id) GROUP BY ALL
)
SELECT w.week_start, w.category_id,
    row_number() OVER (PARTITION BY w.week_start, w.category_id ORDER BY w.units DESC, w.product_id)::INT AS position,
    w.product_id, w.units, coalesce(earlier.units, 0) AS previous_units
FROM weekly w LEFT JOIN weekly earlier ON earlier.product_id = w.product_id AND earlier.week_start = w.week_start - 7
QUALIFY position <= 3
