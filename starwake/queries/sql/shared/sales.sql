-- with: newest_facts
-- The active facts with their month and revenue.
SELECT *, date_trunc('month', order_date)::DATE AS order_month,
       coalesce(unit_price::DOUBLE, 0) * coalesce(quantity, 0) * (1 - coalesce(discount::DOUBLE, 0)) AS revenue
FROM newest_facts
WHERE is_deleted = 0
