-- with: field_values
SELECT a.source_table, field_name, count(*) AS changes,
       count(*) FILTER (b.fit IS NULL) AS filled, count(*) FILTER (a.fit IS NULL) AS cleared
FROM field_values b JOIN field_values a USING (event_id, field_name) JOIN cdc_events USING (event_id)
WHERE operation = 'u' AND b.side = 'before' AND a.side = 'after' AND a.fit IS DISTINCT FROM b.fit
GROUP BY ALL
