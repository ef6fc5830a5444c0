-- with: newest_facts
SELECT order_id, product_key, coalesce(strftime(v.order_date, '%Y%m')::INT, 197001) AS stale_month,
       coalesce(strftime(n.order_date, '%Y%m')::INT, 197001) AS current_month, v.insert_seq AS stale_seq
FROM fact_orders v JOIN newest_facts n USING (order_id, product_key)
WHERE stale_month <> current_month
QUALIFY v.is_deleted = 0 AND row_number() OVER (
    PARTITION BY order_id, product_key, stale_month ORDER BY v.updated_at DESC, v.insert_seq DESC) = 1
