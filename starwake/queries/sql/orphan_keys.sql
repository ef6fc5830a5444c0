-- with: sales, orphaned_fact_keys, newest_customers, newest_products
WITH uses(user_table, column_name, dimension, missing_key, user_deleted) AS (
    SELECT 'dim_customer', 'geography_key', 'dim_geography', geography_key, is_deleted FROM newest_customers
    UNION ALL SELECT 'dim_suppliers', 'geography_key', 'dim_geography', geography_key, is_deleted FROM dim_suppliers
    UNION ALL SELECT 'dim_employees', 'geography_key', 'dim_geography', geography_key, is_deleted FROM dim_employees
    UNION ALL SELECT 'dim_employees', 'parent_employee_key', 'dim_employees', parent_employee_key, is_deleted
              FROM dim_employees
    UNION ALL SELECT 'dim_products', 'supplier_key', 'dim_suppliers', supplier_key, is_deleted FROM newest_products
    UNION ALL SELECT 'fact_employee_territories', 'employee_key', 'dim_employees', employee_key, is_deleted
              FROM fact_employee_territories
    UNION ALL SELECT 'fact_employee_territories', 'territory_key', 'dim_territories', territory_key, is_deleted
              FROM fact_employee_territories
)
SELECT user_table AS table_name, column_name, missing_key, count(*) AS referring_rows
FROM uses ANTI JOIN stored_rows s ON s.table_name = dimension AND row_key = missing_key::VARCHAR
WHERE user_deleted = 0 AND missing_key IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'fact_orders', column_name, missing_key, count(*)
FROM orphaned_fact_keys SEMI JOIN sales USING (insert_seq)
GROUP BY ALL
