-- The before and after images that are JSON objects.
SELECT event_id, source_table, side, image
FROM (SELECT event_id, source_table, side, CASE WHEN json_valid(text) THEN text END AS image
      FROM (SELECT event_id, source_table, 'before' AS side, before_data AS text FROM cdc_events
            UNION ALL
            SELECT event_id, source_table, 'after', after_data FROM cdc_events))
WHERE json_type(image) = 'OBJECT'
