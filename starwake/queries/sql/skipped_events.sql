-- with: typed_events, load_position
SELECT event_id, source_table, operation, business_key,
       CASE WHEN business_key IS NOT NULL
            THEN lead(event_id) OVER (PARTITION BY source_table, business_key ORDER BY event_id) END AS next_event_id
FROM typed_events
QUALIFY NOT processed AND event_id <= (SELECT watermark FROM load_position)
