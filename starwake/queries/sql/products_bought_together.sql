-- with: described_sales
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS popularity
    FROM (SELECT DISTINCT order_id, product_id FROM described_sales WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
       a.popularity AS orders_a, b.popularity AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM members) / a.popularity / b.popularity AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.popularity, b.popularity
HAVING count(*) >= 3
