-- The newest version of each product key.
SELECT * FROM dim_products
QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY updated_at DESC, insert_seq DESC) = 1
