-- with: field_values
SELECT event_id, source_table, field_name, raw AS raw_value
FROM field_values
WHERE side = 'after' AND raw IS NOT NULL AND fit IS NULL
