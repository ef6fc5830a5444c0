-- with: unstaged_positions
SELECT (SELECT coalesce(max(event_id), 0) FROM cdc_events)
           + row_number() OVER (ORDER BY kafka_topic, kafka_partition, kafka_offset) AS event_id, *
FROM unstaged_positions
