-- with: sales
SELECT shipper_key, calendar_year, season_name, company_name AS shipper_name, count(*) AS orders,
       count(shipped_date) AS shipped_orders, count(*) FILTER (shipped_date > required_date) AS late_orders,
       avg((epoch_us(shipped_date) - epoch_us(order_date)) / 86400e6) AS avg_days_to_ship,
       coalesce(sum(freight), 0)::DECIMAL(38, 4) AS freight
FROM (SELECT * FROM sales QUALIFY product_key = min(product_key) OVER (PARTITION BY order_id))
LEFT JOIN dim_shippers USING (shipper_key)
LEFT JOIN dim_date ON date_key = order_date_key
GROUP BY ALL
