-- with: latest_events
SELECT source_table, business_key, source_event_id
FROM latest_events e
WHERE is_live AND NOT EXISTS (
    SELECT 1 FROM cdc_events t WHERE t.operation = 't' AND t.source_table = e.source_table AND t.event_id >= e.event_id)
