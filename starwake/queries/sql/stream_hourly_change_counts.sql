-- with: deliveries
SELECT date_trunc('hour', epoch_ms(if(millis BETWEEN -62135596800000 AND 253402300799999, millis, NULL)))::TIMESTAMPTZ
           AS change_hour,
       source_table, operation, count(DISTINCT (kafka_topic, kafka_partition, kafka_offset)) AS changes,
       max(kafka_timestamp) AS last_arrival
FROM (SELECT *, try_cast(regexp_extract(envelope ->> '$.source.ts_ms', '^[+-]?[0-9]+$') AS BIGINT) AS millis
      FROM deliveries WHERE error_type IS NULL)
GROUP BY ALL
