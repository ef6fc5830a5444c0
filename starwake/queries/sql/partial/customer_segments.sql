-- with: described_sales
SELECT customer_id, max(max(order_date::DATE)) OVER () - max(order_date::DATE) AS recency_days,
       count(DISTINCT order_id) AS distinct_orders, sum(revenue) AS net_revenue
FROM described_sales
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id
