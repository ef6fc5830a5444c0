-- with: chains
SELECT employee_key, manager_key, depth, coalesce(next_key NOT IN (SELECT employee_key FROM staff), true) AS is_top
FROM chains
WHERE depth > 0
