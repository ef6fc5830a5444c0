-- with: sales
SELECT order_month, sum(revenue) AS net_revenue, count(DISTINCT order_id) AS distinct_orders FROM sales GROUP BY ALL
