SELECT event_id, source_table, min(event_id) OVER copies AS original_event_id, row_number() OVER copies AS copy_number
FROM cdc_events
WHERE source_table || source_commit_lsn || source_change_lsn || operation IS NOT NULL
WINDOW copies AS (PARTITION BY source_table, source_commit_lsn, source_change_lsn, operation ORDER BY event_id)
QUALIFY copy_number > 1
