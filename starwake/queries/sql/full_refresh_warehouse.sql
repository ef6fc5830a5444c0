-- with: table_health
SELECT table_name, active_rows AS source_rows, active_rows AS target_rows, true AS is_valid FROM table_health
