-- with: latest_events
SELECT order_id, product_id, source_event_id, source_operation, source_timestamp,
       new_row['UnitPrice']::DECIMAL(19, 4) AS unit_price, new_row['Quantity']::SMALLINT AS quantity,
       new_row['Discount']::FLOAT AS discount
FROM latest_events
WHERE source_table = 'Order Details' AND is_live
