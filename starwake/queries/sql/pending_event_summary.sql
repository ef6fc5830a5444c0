SELECT source_table, operation, count(*) AS event_count,
       min(ingested_at) AS oldest_event_at, max(ingested_at) AS newest_event_at
FROM cdc_events
WHERE NOT processed
GROUP BY ALL
