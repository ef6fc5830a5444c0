-- with: deliveries
-- The accepted positions that the log lacks.
SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, source_table, operation
FROM deliveries ANTI JOIN cdc_events USING (kafka_topic, kafka_partition, kafka_offset)
WHERE error_type IS NULL
