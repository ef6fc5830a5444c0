-- The newest version of each customer key.
SELECT * FROM dim_customer
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY updated_at DESC, insert_seq DESC) = 1
