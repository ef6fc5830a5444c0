-- with: table_health
SELECT * FROM table_health
