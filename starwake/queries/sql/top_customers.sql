-- with: described_sales
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, customer_id)::INT AS place, customer_id, shown AS company_name,
       sum(revenue) AS net_revenue, count(DISTINCT order_id) AS distinct_orders
FROM described_sales
JOIN (SELECT customer_alternate_key AS customer_id,
             last(company_name ORDER BY updated_at, end_date IS NULL, customer_key) AS shown
      FROM newest_customers GROUP BY ALL) USING (customer_id)
GROUP BY customer_id, shown
QUALIFY place <= 10
