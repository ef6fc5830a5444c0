-- The foreign keys of the facts with their dimensions.
SELECT * FROM (VALUES
    ('product_key', 'dim_products'), ('customer_key', 'dim_customer'), ('employee_key', 'dim_employees'),
    ('shipper_key', 'dim_shippers'), ('geography_key', 'dim_geography'), ('order_date_key', 'dim_date'),
    ('required_date_key', 'dim_date'), ('shipped_date_key', 'dim_date')
) AS key_columns(column_name, dimension)
