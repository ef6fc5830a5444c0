-- The newest version of each geography key.
SELECT * FROM dim_geography
QUALIFY row_number() OVER (PARTITION BY geography_key ORDER BY updated_at DESC, insert_seq DESC) = 1
