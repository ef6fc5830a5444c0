SELECT l_orderkey AS order_id, l_partkey AS product_key, o_custkey AS customer_key,
       try_cast(sum(trunc(l_quantity)) FILTER (isfinite(l_quantity)) AS INTEGER) AS quantity,
       try_cast(max(l_discount) FILTER (isfinite(l_discount)) AS FLOAT) AS discount,
       o_orderdate::TIMESTAMPTZ AS order_date, max(l_shipdate)::TIMESTAMPTZ AS shipped_date,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS updated_at, 0 AS is_deleted,
       c_name AS company_name, p_type AS category_name, try_cast(p_retailprice AS DECIMAL(19, 4)) AS list_price
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN part ON p_partkey = l_partkey
WHERE l_partkey IS NOT NULL
GROUP BY ALL
