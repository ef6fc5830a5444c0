-- with: sales, orphaned_fact_keys, active_business_ids
-- The checks that follow an incremental load.
SELECT *, observed = 0 OR check_name IN ('active_facts', 'deleted_facts') AS passed
FROM (SELECT 'duplicate_facts' AS check_name, count(*) - count(DISTINCT (order_id, product_key)) AS observed FROM sales
      UNION ALL
      SELECT 'duplicate_customers', count(*) - count(DISTINCT business_id)
      FROM active_business_ids WHERE entity = 'customer'
      UNION ALL
      SELECT 'duplicate_products', count(*) - count(DISTINCT business_id)
      FROM active_business_ids WHERE entity = 'product'
      UNION ALL
      SELECT 'orphans:' || column_name, count(missing_key)
      FROM key_columns
      LEFT JOIN (SELECT * FROM orphaned_fact_keys SEMI JOIN sales USING (insert_seq)) USING (column_name)
      WHERE dimension <> 'dim_date' GROUP BY column_name
      UNION ALL
      SELECT 'active_facts', count(*) FROM sales
      UNION ALL
      SELECT 'deleted_facts', count(*) FROM newest_facts WHERE is_deleted = 1)
