-- The ten warehouse tables.
SELECT unnest(['dim_date', 'dim_geography', 'dim_customer', 'dim_employees', 'dim_suppliers', 'dim_products',
               'dim_shippers', 'dim_territories', 'fact_employee_territories', 'fact_orders']) AS table_name
