-- with: current_lines
WITH prices AS (
    SELECT product_id, source_timestamp, event_id AS price_event_id,
           CASE WHEN is_live THEN new_row['UnitPrice']::DECIMAL(19, 4) END AS list_price
    FROM keyed_events WHERE source_table = 'Products'
)
SELECT order_id, l.product_id, unit_price, price_event_id, list_price,
       (unit_price - list_price)::DECIMAL(38, 4) AS price_gap
FROM current_lines l LEFT JOIN prices p ON p.product_id = l.product_id AND source_timestamp <= order_date
QUALIFY row_number() OVER (PARTITION BY order_id, l.product_id ORDER BY source_timestamp DESC, price_event_id DESC) = 1
