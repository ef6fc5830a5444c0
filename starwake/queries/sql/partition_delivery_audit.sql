-- with: deliveries
SELECT kafka_topic, kafka_partition, count(*) AS deliveries, count(DISTINCT kafka_offset) AS positions,
       min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(DISTINCT kafka_offset) FILTER (staged) AS already_staged,
       count(DISTINCT kafka_offset) FILTER (staged IS NULL AND error_type IS NOT NULL) AS rejected,
       count(DISTINCT kafka_offset) FILTER (staged IS NULL AND error_type IS NULL) AS to_stage
FROM deliveries
LEFT JOIN (SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, true AS staged FROM cdc_events)
    USING (kafka_topic, kafka_partition, kafka_offset)
GROUP BY ALL
