-- with: described_sales
SELECT row_number() OVER (ORDER BY order_date DESC, order_id DESC)::INT AS place, *
FROM (SELECT order_id, order_date, company_name, country,
             count(*) OVER whole_order AS line_count, sum(revenue) OVER whole_order AS net_revenue
      FROM described_sales
      WINDOW whole_order AS (PARTITION BY order_id)
      QUALIFY product_key = min(product_key) OVER whole_order)
WHERE order_date IS NOT NULL
QUALIFY place <= 20
