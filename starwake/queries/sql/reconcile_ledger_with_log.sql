SELECT run_day, coalesce(runs, 0) AS runs, coalesce(succeeded, 0) AS succeeded, coalesce(failed, 0) AS failed,
       coalesce(unclosed, 0) AS unclosed, coalesce(written, 0) AS records_written,
       coalesce(lost, 0) AS records_failed, coalesce(staged, 0) AS staged_events,
       coalesce(staged, 0) - coalesce(written, 0) AS unaccounted, last_error
FROM (SELECT started_at::DATE AS run_day, count(*) AS runs,
             count(*) FILTER (status = 'SUCCESS') AS succeeded,
             count(*) FILTER (status = 'FAILED') AS failed,
             count(*) FILTER (status = 'RUNNING') AS unclosed,
             (sum(records_written) FILTER (status = 'SUCCESS'))::BIGINT AS written,
             (sum(records_failed) FILTER (status = 'FAILED'))::BIGINT AS lost,
             last(error_message ORDER BY run_id) FILTER (status = 'FAILED') AS last_error
      FROM pipeline_runs
      GROUP BY ALL)
FULL JOIN (SELECT ingested_at::DATE AS run_day, count(*) AS staged FROM cdc_events GROUP BY ALL) USING (run_day)
