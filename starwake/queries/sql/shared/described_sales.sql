-- with: sales, newest_customers, newest_products, newest_geographies
-- The active facts with the values of their dimensions.
SELECT s.*, year(order_date)::INT AS order_year, g.country, p.category_name, c.company_name,
       p.product_alternate_key AS product_id, c.customer_alternate_key AS customer_id
FROM sales s
LEFT JOIN newest_geographies g USING (geography_key)
LEFT JOIN newest_products p USING (product_key)
LEFT JOIN newest_customers c USING (customer_key)
