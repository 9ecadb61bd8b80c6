SELECT product_id, member.key AS attribute, member.value ->> '$' AS attribute_value
FROM (SELECT product_id, try_cast(detail AS JSON) AS detail FROM products) p, json_each(p.detail) member
WHERE json_type(p.detail) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY product_id, member.key ORDER BY member.id DESC) = 1
