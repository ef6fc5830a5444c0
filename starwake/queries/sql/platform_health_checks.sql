-- with: load_position, incremental_checks, described_sales
SELECT 'staging' AS component, 'pending_events' AS check_name, count(*) AS observed, count(*) = 0 AS passed
FROM cdc_events
WHERE event_id > (SELECT watermark FROM load_position)
UNION ALL
SELECT 'staging', 'null_position', count(*), count(*) = 0
FROM cdc_events
WHERE kafka_topic IS NULL OR kafka_partition IS NULL OR kafka_offset IS NULL
UNION ALL
SELECT 'staging', 'unknown_run_status', count(*), count(*) = 0
FROM pipeline_runs
WHERE coalesce(status, '') NOT IN ('RUNNING', 'SUCCESS', 'FAILED')
UNION ALL
SELECT 'warehouse', * FROM incremental_checks
UNION ALL
SELECT 'dashboard', 'filter_values:' || filter_name, choices, choices > 0
FROM (SELECT count(DISTINCT order_year) AS year, count(DISTINCT country) AS country,
             count(DISTINCT category_name) AS category
      FROM described_sales)
UNPIVOT (choices FOR filter_name IN (year, country, category))
