-- with: latest_events, load_position, newest_customers, newest_products
WITH candidates AS (
    SELECT 'customer' AS entity, 'Customers' AS source_table, customer_alternate_key AS business_key,
           customer_key AS surrogate_key, company_name AS display_name, start_date, end_date, updated_at, is_deleted
    FROM newest_customers
    UNION ALL
    SELECT 'product', 'Products', product_alternate_key, product_key, product_name,
           start_date, end_date, updated_at, is_deleted
    FROM newest_products
), standing AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY entity, business_key ORDER BY updated_at DESC, end_date IS NULL DESC, surrogate_key DESC) = 1
), named AS (
    SELECT source_table, if(source_table = 'Customers', 'CustomerID', 'ProductID') AS field_name,
           unnest([old_row[field_name], new_row[field_name]]) AS business_key
    FROM typed_events WHERE event_id > (SELECT watermark FROM load_position)
)
SELECT entity, business_key AS business_id, surrogate_key, display_name, start_date,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS end_date, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS updated_at,
       1 AS is_deleted
FROM standing
SEMI JOIN named USING (source_table, business_key)
ANTI JOIN (SELECT * FROM latest_events WHERE is_live) USING (source_table, business_key)
WHERE standing.is_deleted = 0
