-- with: keyed_events
WITH dated AS (
    SELECT event_id, product_id, is_live, date_trunc('month', source_timestamp)::DATE AS event_month,
           new_row['CategoryID']::BIGINT AS category_id, new_row['UnitsInStock']::SMALLINT AS units,
           new_row['UnitPrice']::DECIMAL(19, 4) AS price
    FROM keyed_events WHERE source_table = 'Products' AND source_timestamp IS NOT NULL
), month_ends AS (
    SELECT * FROM (SELECT DISTINCT event_month AS stock_month FROM dated) JOIN dated ON event_month <= stock_month
    QUALIFY event_id = max(event_id) OVER (PARTITION BY stock_month, product_id)
)
SELECT stock_month, category_id, count(*) AS products, coalesce(sum(units), 0)::BIGINT AS units_in_stock,
       coalesce(sum(units * price), 0)::DECIMAL(38, 4) AS stock_value
FROM month_ends
WHERE is_live
GROUP BY ALL
