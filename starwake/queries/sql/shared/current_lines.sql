-- with: latest_events
-- The current order lines that have a current order.
SELECT d.order_id, d.product_id, o.new_row['CustomerID'] AS customer_id,
       epoch_ms(o.new_row['OrderDate']::BIGINT)::TIMESTAMPTZ AS order_date,
       epoch_ms(o.new_row['ShippedDate']::BIGINT)::TIMESTAMPTZ AS shipped_date,
       o.new_row['ShipCountry'] AS ship_country,
       d.new_row['UnitPrice']::DECIMAL(19, 4) AS unit_price,
       d.new_row['Quantity']::SMALLINT AS quantity,
       d.new_row['Discount']::FLOAT AS discount,
       o.event_id AS order_event_id, d.event_id AS detail_event_id,
       greatest(o.source_timestamp, d.source_timestamp) AS changed_at
FROM latest_events d JOIN latest_events o ON o.order_id = d.order_id
WHERE d.source_table = 'Order Details' AND d.is_live AND o.source_table = 'Orders' AND o.is_live
