-- with: load_position
SELECT check_name, count(*) FILTER (violated) AS violations, min(event_id) FILTER (violated) AS first_event_id,
       violations = 0 AS passed
FROM (SELECT event_id,
             event_id > watermark AS pending,
             event_id > watermark
             AND coalesce(source_table, '') NOT IN ('Customers', 'Products', 'Orders', 'Order Details')
                 AS unsupported_table,
             operation = 't' AS "truncate",
             event_id IS NOT NULL AND operation IS NULL AS null_operation,
             operation NOT IN ('r', 'c', 'u', 'd', 't') AS unknown_operation,
             least(kafka_partition, kafka_offset) < 0 AS negative_position,
             processed <> (processed_at IS NOT NULL) AS processed_mismatch
      FROM load_position LEFT JOIN cdc_events ON true)
UNPIVOT INCLUDE NULLS (violated FOR check_name IN (
    pending, unsupported_table, "truncate", null_operation, unknown_operation, negative_position, processed_mismatch))
GROUP BY check_name
