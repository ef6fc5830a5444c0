-- with: sales
SELECT order_id, shipped_date > required_date AS is_late
FROM sales
QUALIFY product_key = min(product_key) OVER (PARTITION BY order_id)
    AND order_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND required_date IS NOT NULL
