-- with: latest_events
SELECT product_id, source_event_id, source_operation, source_timestamp, new_row['ProductName'] AS product_name,
       new_row['SupplierID']::BIGINT AS supplier_id, new_row['CategoryID']::BIGINT AS category_id,
       new_row['QuantityPerUnit'] AS quantity_per_unit, new_row['UnitPrice']::DECIMAL(19, 4) AS unit_price,
       new_row['UnitsInStock']::SMALLINT AS units_in_stock, new_row['UnitsOnOrder']::SMALLINT AS units_on_order,
       new_row['ReorderLevel']::SMALLINT AS reorder_level, new_row['Discontinued']::BOOLEAN AS discontinued
FROM latest_events
WHERE source_table = 'Products' AND is_live
