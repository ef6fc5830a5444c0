-- The active employees.
SELECT employee_key, parent_employee_key FROM dim_employees WHERE is_deleted = 0
