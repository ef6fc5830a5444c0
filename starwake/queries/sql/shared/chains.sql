-- with: staff
-- Every employee with themselves, at depth 0, and each manager above them.
WITH RECURSIVE walk AS (
    SELECT employee_key, employee_key AS manager_key, parent_employee_key AS next_key, [employee_key] AS visited
    FROM staff
    UNION ALL
    SELECT w.employee_key, s.employee_key, s.parent_employee_key, list_append(visited, s.employee_key)
    FROM walk w JOIN staff s ON s.employee_key = w.next_key
    WHERE NOT list_contains(visited, s.employee_key)
)
SELECT employee_key, manager_key, next_key, (len(visited) - 1)::INT AS depth FROM walk
