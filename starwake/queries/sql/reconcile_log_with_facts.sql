-- with: keyed_events, load_position, described_sales
WITH loaded AS (
    SELECT * FROM keyed_events
    WHERE source_table IN ('Orders', 'Order Details') AND event_id <= (SELECT watermark FROM load_position)
    QUALIFY event_id = max(event_id) OVER (PARTITION BY source_table, business_key)
), expected AS (
    SELECT d.order_id, d.product_id, d.new_row['UnitPrice']::DECIMAL(19, 4) AS unit_price,
           d.new_row['Quantity']::BIGINT AS quantity,
           epoch_ms(o.new_row['ShippedDate']::BIGINT)::TIMESTAMPTZ AS shipped_date
    FROM loaded d JOIN loaded o ON o.order_id = d.order_id
    WHERE d.source_table = 'Order Details' AND d.is_live AND o.source_table = 'Orders' AND o.is_live
), found AS (
    SELECT order_id, product_id, count(*) AS facts, max(unit_price) AS unit_price, sum(quantity)::BIGINT AS quantity,
           max(shipped_date) AS shipped_date
    FROM described_sales WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM loaded) GROUP BY ALL
)
SELECT order_id, product_id,
       CASE WHEN f.order_id IS NULL THEN 'missing'
            WHEN e.order_id IS NULL THEN 'extra'
            WHEN facts > 1 THEN 'duplicate'
            WHEN e.unit_price IS DISTINCT FROM f.unit_price OR e.quantity IS DISTINCT FROM f.quantity
              OR e.shipped_date IS DISTINCT FROM f.shipped_date THEN 'different' END AS problem,
       e.quantity AS log_quantity, f.quantity AS fact_quantity
FROM expected e FULL JOIN found f USING (order_id, product_id)
WHERE problem IS NOT NULL
