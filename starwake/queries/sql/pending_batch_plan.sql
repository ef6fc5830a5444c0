-- with: typed_events, load_position
SELECT batch_number, count(*) AS events, min(event_id) AS first_event_id, max(event_id) AS last_event_id,
       lag(max(event_id), 1, watermark) OVER (ORDER BY batch_number) AS watermark_before,
       list_unique(flatten(list([old_row['OrderID'], new_row['OrderID']])))::BIGINT AS orders
FROM (SELECT *, (row_number() OVER (ORDER BY event_id) + 999) // 1000 AS batch_number
      FROM typed_events JOIN load_position ON event_id > watermark)
GROUP BY batch_number, watermark
