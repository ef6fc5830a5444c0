-- with: described_sales, table_health
WITH chosen AS (SELECT * FROM described_sales WHERE order_year = 2024)
SELECT 'net_revenue' AS panel, 'all' AS label, coalesce(sum(revenue), 0) AS amount FROM chosen
UNION ALL SELECT 'distinct_orders', 'all', count(DISTINCT order_id) FROM chosen
UNION ALL SELECT 'avg_order_value', 'all', sum(revenue) / count(DISTINCT order_id) FROM chosen
UNION ALL SELECT 'units_sold', 'all', coalesce(sum(quantity), 0) FROM chosen
UNION ALL SELECT 'avg_discount', 'all', avg(discount::DOUBLE) FROM chosen
UNION ALL SELECT 'monthly_revenue', strftime(order_month, '%Y-%m'), sum(revenue) FROM chosen GROUP BY order_month
UNION ALL SELECT 'monthly_orders', strftime(order_month, '%Y-%m'), count(DISTINCT order_id)
          FROM chosen GROUP BY order_month
UNION ALL SELECT 'category_mix', category_name, sum(revenue) FROM chosen GROUP BY category_name
UNION ALL (SELECT 'top_markets', country, sum(revenue) FROM chosen WHERE country IS NOT NULL
           GROUP BY country ORDER BY 3 DESC, country LIMIT 10)
UNION ALL (SELECT 'top_products', product_id::VARCHAR, sum(revenue) FROM chosen WHERE product_id IS NOT NULL
           GROUP BY product_id ORDER BY 3 DESC, product_id LIMIT 10)
UNION ALL (SELECT 'top_customers', customer_id, sum(revenue) FROM chosen WHERE customer_id IS NOT NULL
           GROUP BY customer_id ORDER BY 3 DESC, customer_id LIMIT 10)
UNION ALL (SELECT 'recent_orders', order_id::VARCHAR, sum(revenue) FROM chosen
           GROUP BY order_id ORDER BY arg_min(order_date, product_key) DESC, order_id DESC LIMIT 20)
UNION ALL SELECT 'row_health', table_name, active_rows FROM table_health
