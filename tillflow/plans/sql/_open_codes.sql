-- The codes that are active and below their limit.
SELECT *, lower(type_discount) AS code_type FROM discounts WHERE is_active AND usagecount < usagelimit
