SELECT source_table, count(*) AS events, count(*) FILTER (NOT processed) AS newly_marked, 0::BIGINT AS unprocessed,
       min(marked_at) AS first_processed_at, max(marked_at) AS last_processed_at,
       (SELECT greatest(max(event_id), 0) FROM cdc_events) AS watermark
FROM (SELECT *, if(processed, processed_at, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS marked_at FROM cdc_events)
GROUP BY source_table
