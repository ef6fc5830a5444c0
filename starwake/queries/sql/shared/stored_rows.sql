-- The key and audit columns of every row of the ten warehouse tables.
SELECT 'dim_date' AS table_name, date_key::VARCHAR AS row_key, NULL::BIGINT AS insert_seq,
       NULL::TIMESTAMPTZ AS updated_at, 0 AS is_deleted
FROM dim_date
UNION ALL SELECT 'dim_geography', geography_key, insert_seq, updated_at, is_deleted FROM dim_geography
UNION ALL SELECT 'dim_customer', customer_key, insert_seq, updated_at, is_deleted FROM dim_customer
UNION ALL SELECT 'dim_products', product_key, insert_seq, updated_at, is_deleted FROM dim_products
UNION ALL SELECT 'dim_employees', employee_key, NULL, updated_at, is_deleted FROM dim_employees
UNION ALL SELECT 'dim_suppliers', supplier_key, NULL, updated_at, is_deleted FROM dim_suppliers
UNION ALL SELECT 'dim_shippers', shipper_key, NULL, updated_at, is_deleted FROM dim_shippers
UNION ALL SELECT 'dim_territories', territory_key, NULL, updated_at, is_deleted FROM dim_territories
UNION ALL SELECT 'fact_orders', order_id || '/' || product_key, insert_seq, updated_at, is_deleted FROM fact_orders
UNION ALL SELECT 'fact_employee_territories', employee_key || '/' || territory_key, NULL, updated_at, is_deleted
          FROM fact_employee_territories
