-- with: described_sales
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, country)::INT AS place, country,
       sum(revenue) AS net_revenue, count(DISTINCT order_id) AS distinct_orders
FROM described_sales
WHERE country IS NOT NULL
GROUP BY country
QUALIFY place <= 10
