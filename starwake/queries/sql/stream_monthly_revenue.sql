-- with: sales
SELECT order_month, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       sum(revenue) AS net_revenue
FROM sales
GROUP BY ALL
