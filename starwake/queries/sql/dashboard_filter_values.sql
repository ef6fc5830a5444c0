-- with: described_sales
SELECT filter_name, filter_value, count(*) AS line_count
FROM (SELECT order_year::VARCHAR AS year, country, category_name AS category FROM described_sales)
UNPIVOT (filter_value FOR filter_name IN (year, country, category))
GROUP BY ALL
