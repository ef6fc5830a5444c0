-- with: unstaged_positions
SELECT pass_number,
       (SELECT count(*) FROM deliveries WHERE error_type IS NULL) AS records_read,
       (SELECT count(*) FROM unstaged_positions) * (2 - pass_number) AS records_written,
       0 AS records_failed,
       (SELECT count(*) FROM unstaged_positions) + (SELECT count(*) FROM cdc_events) AS staged_events
FROM (VALUES (1), (2)) AS passes(pass_number)
