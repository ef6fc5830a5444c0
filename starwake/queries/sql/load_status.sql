-- with: load_position
SELECT watermark AS last_event_id, coalesce(max(event_id), 0) AS latest_event_id,
       count(*) FILTER (event_id > watermark) AS pending_events, pending_events = 0 AS is_caught_up
FROM load_position LEFT JOIN cdc_events ON true
GROUP BY watermark
