SELECT kafka_topic, kafka_partition, kafka_offset + 1 AS first_missing,
       lead(kafka_offset) OVER (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset) - 1 AS last_missing,
       last_missing - kafka_offset AS missing_offsets
FROM (SELECT kafka_topic, kafka_partition, kafka_offset FROM change_messages
      UNION
      SELECT kafka_topic, kafka_partition, kafka_offset FROM cdc_events)
QUALIFY missing_offsets > 0
