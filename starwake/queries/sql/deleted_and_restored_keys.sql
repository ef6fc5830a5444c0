-- with: keyed_events
SELECT source_table, business_key, count(*) FILTER (operation = 'd') AS deletes,
       count(*) FILTER (is_live AND previous_operation = 'd') AS restores,
       max(event_id) FILTER (operation = 'd') AS last_delete_event_id,
       last(source_timestamp ORDER BY event_id) FILTER (operation = 'd') AS last_deleted_at,
       last(is_live ORDER BY event_id) AS is_current
FROM (SELECT *, lag(operation) OVER (PARTITION BY source_table, business_key ORDER BY event_id) AS previous_operation
      FROM keyed_events)
GROUP BY ALL
HAVING deletes > 0
