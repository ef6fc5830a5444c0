-- with: images, declared_fields
WITH afters AS (SELECT * FROM images
                WHERE side = 'after' AND source_table IN (SELECT source_table FROM declared_fields)),
sent AS (SELECT DISTINCT source_table, event_id, unnest(json_keys(image)) AS field_name FROM afters),
names AS (SELECT source_table, field_name FROM sent UNION SELECT source_table, field_name FROM declared_fields)
SELECT source_table, field_name, field_type IS NOT NULL AS is_declared, count(event_id) AS present,
       coalesce(any_value(total), 0) - count(event_id) AS absent,
       min(event_id) AS first_event_id, max(event_id) AS last_event_id
FROM names
LEFT JOIN declared_fields USING (source_table, field_name)
LEFT JOIN sent USING (source_table, field_name)
LEFT JOIN (SELECT source_table, count(*) AS total FROM afters GROUP BY ALL) USING (source_table)
GROUP BY ALL
