-- with: newest_customers, newest_products
-- The business id and key of each active customer and each active, open product.
SELECT 'customer' AS entity, customer_alternate_key AS business_id, customer_key AS surrogate_key
FROM newest_customers WHERE is_deleted = 0
UNION ALL
SELECT 'product', product_alternate_key::VARCHAR, product_key
FROM newest_products WHERE is_deleted = 0 AND end_date IS NULL
