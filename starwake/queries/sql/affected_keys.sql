-- with: typed_events, load_position
SELECT entity, business_id, count(DISTINCT event_id) AS events, max(event_id) AS last_event_id
FROM (SELECT entity, event_id, unnest([old_row[field_name], new_row[field_name]]) AS business_id
      FROM typed_events
      JOIN (VALUES ('Customers', 'customer', 'CustomerID'), ('Products', 'product', 'ProductID'),
                   ('Orders', 'order', 'OrderID'), ('Order Details', 'order', 'OrderID'))
          AS subjects(source_table, entity, field_name) USING (source_table)
      WHERE event_id > (SELECT watermark FROM load_position))
WHERE business_id IS NOT NULL
GROUP BY ALL
