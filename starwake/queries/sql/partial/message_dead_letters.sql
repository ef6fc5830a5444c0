-- with: deliveries
SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, error_type,
       coalesce(octet_length(message_value), 0) AS value_bytes
FROM deliveries
WHERE error_type IS NOT NULL
