-- The newest version of each order line.
SELECT * FROM fact_orders
QUALIFY row_number() OVER (PARTITION BY order_id, product_key ORDER BY updated_at DESC, insert_seq DESC) = 1
