-- with: key_columns, stored_rows
-- Each foreign key of a stored fact that its dimension lacks.
SELECT insert_seq, column_name, missing_key
FROM (UNPIVOT (SELECT insert_seq, COLUMNS('.*_key') FROM fact_orders)
      ON COLUMNS('.*_key') INTO NAME column_name VALUE missing_key)
JOIN key_columns USING (column_name)
ANTI JOIN stored_rows ON table_name = dimension AND row_key = missing_key::VARCHAR
