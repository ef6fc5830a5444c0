-- with: sales
SELECT coalesce(sum(revenue), 0) AS net_revenue, count(DISTINCT order_id) AS distinct_orders,
       sum(revenue) / count(DISTINCT order_id) AS avg_order_value, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       avg(discount::DOUBLE) AS avg_discount, count(*) AS line_count
FROM sales
