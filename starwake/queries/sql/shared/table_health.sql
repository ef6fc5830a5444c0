-- with: stored_rows, table_names
-- Row counts of each warehouse table.
SELECT table_name, count(row_key) AS stored_rows,
       count(*) FILTER (place = 1 AND is_deleted = 0) AS active_rows,
       count(*) FILTER (place = 1 AND is_deleted = 1) AS deleted_rows,
       count(*) FILTER (place > 1) AS superseded_rows,
       max(updated_at) AS last_updated_at
FROM table_names
LEFT JOIN (SELECT *,
                  row_number() OVER (PARTITION BY table_name, row_key ORDER BY updated_at DESC, insert_seq DESC) AS place
           FROM stored_rows) USING (table_name)
GROUP BY table_name
