-- with: described_sales
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS distinct_orders,
       sum(revenue) AS net_revenue
FROM (SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
      FROM described_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
GROUP BY ALL
