-- with: typed_events
SELECT event_id, source_table, operation, processed
FROM typed_events
QUALIFY NOT processed OR business_key IS NULL
     OR event_id = max(event_id) OVER (PARTITION BY source_table, business_key, processed)
