-- with: table_names, orphaned_fact_keys
SELECT *, observed = expected AS passed
FROM (SELECT 'rows:' || table_name AS check_name, count(row_key) AS observed, count(DISTINCT row_key) AS expected
      FROM table_names LEFT JOIN stored_rows USING (table_name) GROUP BY table_name
      UNION ALL
      SELECT 'orphans:' || column_name, count(missing_key), 0
      FROM key_columns LEFT JOIN orphaned_fact_keys USING (column_name) GROUP BY column_name)
