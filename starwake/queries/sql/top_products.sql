-- with: described_sales
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, product_id)::INT AS place, product_id, product_name,
       sum(revenue) AS net_revenue, coalesce(sum(quantity), 0)::BIGINT AS units_sold
FROM described_sales
JOIN (SELECT product_alternate_key AS product_id,
             last(product_name ORDER BY updated_at, end_date IS NULL, product_key) AS product_name
      FROM newest_products GROUP BY ALL) USING (product_id)
GROUP BY product_id, product_name
QUALIFY place <= 10
