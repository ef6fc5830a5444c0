-- with: newest_facts
SELECT order_id, product_key, coalesce(year(order_date) * 100 + month(order_date), 197001)::INTEGER AS order_month,
       order_date, customer_key, unit_price, quantity, updated_at
FROM newest_facts
WHERE is_deleted = 0 AND order_month BETWEEN 202503 AND 202505
