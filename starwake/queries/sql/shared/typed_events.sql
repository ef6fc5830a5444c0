-- with: field_values
-- All events with their typed images and business keys.
WITH maps AS (
    SELECT event_id, side, map_from_entries(list((field_name, fit))) AS fields FROM field_values GROUP BY ALL
)
SELECT e.*, b.fields AS old_row, a.fields AS new_row,
       coalesce(new_row['CustomerID'], old_row['CustomerID']) AS customer_id,
       coalesce(new_row['ProductID'], old_row['ProductID'])::BIGINT AS product_id,
       coalesce(new_row['OrderID'], old_row['OrderID'])::BIGINT AS order_id,
       CASE source_table WHEN 'Customers' THEN customer_id
                         WHEN 'Products' THEN product_id::VARCHAR
                         WHEN 'Orders' THEN order_id::VARCHAR
                         WHEN 'Order Details' THEN order_id || '/' || product_id END AS business_key,
       coalesce(operation <> 'd', false) AND
       CASE source_table WHEN 'Customers' THEN new_row['CustomerID']
                         WHEN 'Products' THEN new_row['ProductID']
                         WHEN 'Orders' THEN new_row['OrderID']
                         ELSE new_row['OrderID'] || new_row['ProductID'] END IS NOT NULL AS is_live
FROM cdc_events e
LEFT JOIN maps b ON b.event_id = e.event_id AND b.side = 'before'
LEFT JOIN maps a ON a.event_id = e.event_id AND a.side = 'after'
