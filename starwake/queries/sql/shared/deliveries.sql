-- Every delivered message with what its envelope says.
WITH texts AS (SELECT *, try(decode(message_value)) AS text FROM change_messages),
documents AS (SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS document FROM texts),
envelopes AS (
    SELECT *, CASE WHEN json_type(document, '$.payload') <> 'NULL' THEN document -> '$.payload'
                   ELSE document END AS envelope
    FROM documents
)
SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, message_value, envelope,
       (envelope ->> '$.op') AS operation, (envelope ->> '$.source.table') AS source_table,
       CASE WHEN coalesce(octet_length(message_value), 0) = 0 THEN 'empty'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN operation IS NULL THEN 'no_operation'
            WHEN operation NOT IN ('r', 'c', 'u', 'd', 't') THEN 'unknown_operation' END AS error_type
FROM envelopes
