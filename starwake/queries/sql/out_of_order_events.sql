-- with: keyed_events
SELECT event_id, source_table, business_key, source_commit_lsn,
       max(source_commit_lsn) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_commit_lsn,
       lead(event_id) OVER history IS NULL AS decides_state
FROM keyed_events
WINDOW history AS (PARTITION BY source_table, business_key ORDER BY event_id)
QUALIFY source_commit_lsn < newer_commit_lsn
