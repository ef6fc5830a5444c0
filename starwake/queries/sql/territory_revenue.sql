-- with: sales
SELECT territory_key, territory_description, count(*) AS employees,
       coalesce(sum(revenue), 0) AS covered_revenue, coalesce(sum(revenue / links), 0) AS allocated_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY employee_key) AS links FROM fact_employee_territories WHERE is_deleted = 0)
LEFT JOIN (SELECT employee_key, sum(revenue) AS revenue FROM sales GROUP BY ALL) USING (employee_key)
LEFT JOIN dim_territories USING (territory_key)
GROUP BY ALL
