-- with: described_sales
SELECT order_id, product_key, 'Order Details' AS source_table, 'r' AS operation,
       '{"OrderID":' || order_id || ',"ProductID":' || product_id || '}' AS event_key, NULL AS before_data,
       if(row_number() OVER (ORDER BY order_id DESC, product_key DESC) = 1, 'last', 'true') AS snapshot_flag,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS source_timestamp
FROM described_sales
WHERE product_id IS NOT NULL
