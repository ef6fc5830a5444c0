-- with: chains, sales
SELECT manager_key AS employee_key, count(DISTINCT chains.employee_key) AS team_size,
       coalesce(sum(revenue) FILTER (depth = 0), 0) AS own_revenue, coalesce(sum(revenue), 0) AS team_revenue
FROM chains LEFT JOIN sales ON sales.employee_key = chains.employee_key
GROUP BY manager_key
