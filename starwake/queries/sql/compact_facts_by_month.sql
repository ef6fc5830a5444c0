-- with: newest_facts
SELECT coalesce(strftime(v.order_date, '%Y%m')::INT, 197001) AS order_month, count(*) AS versions_before,
       count(n.is_deleted) AS rows_kept, count(*) FILTER (n.is_deleted = 1) AS tombstones_kept
FROM fact_orders v LEFT JOIN newest_facts n USING (insert_seq)
GROUP BY ALL
