-- The members of each call's body where that is a JSON object, with the last value of a repeated name.
SELECT call_id, member.key, json_type(member.value) AS json_kind, member.value ->> '$' AS text
FROM (SELECT call_id, try_cast(body AS JSON) AS body FROM @_calls WHERE op IN ('insert_bill', 'insert_delivery')) c,
    json_each(c.body) member
WHERE json_type(c.body) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY call_id, member.key ORDER BY member.id DESC) = 1
