-- with: keyed_events
-- The last event of every source row.
SELECT *, event_id AS source_event_id, operation AS source_operation
FROM keyed_events
QUALIFY event_id = max(event_id) OVER (PARTITION BY source_table, business_key)
