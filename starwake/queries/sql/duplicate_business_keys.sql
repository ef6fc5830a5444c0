-- with: active_business_ids
SELECT entity, business_id, count(*) AS key_count, min(surrogate_key) AS least_key, max(surrogate_key) AS greatest_key
FROM active_business_ids
GROUP BY ALL
HAVING key_count > 1
