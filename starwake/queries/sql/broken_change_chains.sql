-- with: keyed_events
WITH linked AS (
    SELECT *, lag(event_id) OVER history AS previous_event_id, lag(is_live) OVER history AS was_live,
           lag(new_row) OVER history AS previous_row
    FROM keyed_events
    WINDOW history AS (PARTITION BY source_table, business_key ORDER BY event_id)
)
SELECT DISTINCT event_id, source_table, business_key, previous_event_id,
       CASE WHEN previous_event_id IS NULL THEN 'no_predecessor'
            WHEN NOT was_live THEN 'predecessor_not_live'
            WHEN old_row[field_name] IS DISTINCT FROM previous_row[field_name] THEN 'image_mismatch' END AS problem
FROM linked JOIN declared_fields USING (source_table)
WHERE operation IN ('u', 'd') AND problem IS NOT NULL
