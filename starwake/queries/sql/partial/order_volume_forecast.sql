-- with: sales
SELECT d::DATE AS order_day, count(DISTINCT order_id) AS actual_orders
FROM generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY) AS horizon(d)
LEFT JOIN sales ON order_date::DATE = d::DATE
GROUP BY ALL
