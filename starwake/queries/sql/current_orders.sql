-- with: latest_events
SELECT order_id, source_event_id, source_operation, source_timestamp,
       new_row['CustomerID'] AS customer_id, new_row['EmployeeID']::BIGINT AS employee_id,
       epoch_ms(new_row['OrderDate']::BIGINT)::TIMESTAMPTZ AS order_date,
       epoch_ms(new_row['RequiredDate']::BIGINT)::TIMESTAMPTZ AS required_date,
       epoch_ms(new_row['ShippedDate']::BIGINT)::TIMESTAMPTZ AS shipped_date,
       new_row['ShipVia']::BIGINT AS ship_via, new_row['Freight']::DECIMAL(19, 4) AS freight,
       new_row['ShipName'] AS ship_name, new_row['ShipAddress'] AS ship_address, new_row['ShipCity'] AS ship_city,
       new_row['ShipRegion'] AS ship_region, new_row['ShipPostalCode'] AS ship_postal_code,
       new_row['ShipCountry'] AS ship_country
FROM latest_events
WHERE source_table = 'Orders' AND is_live
