-- with: latest_events
SELECT source_table, business_key, source_event_id, source_operation, source_timestamp, is_live FROM latest_events
