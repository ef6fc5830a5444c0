-- with: described_sales
SELECT grouping(order_year) = 1 AS all_years, grouping(country) = 1 AS all_countries,
       grouping(category_name) = 1 AS all_categories, order_year, country, category_name,
       sum(revenue) AS net_revenue, count(DISTINCT order_id) AS distinct_orders,
       sum(revenue) / count(DISTINCT order_id) AS avg_order_value, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       avg(discount::DOUBLE) AS avg_discount, count(*) AS line_count
FROM described_sales
GROUP BY CUBE (order_year, country, category_name)
HAVING count(*) > 0
