-- with: keyed_events
WITH states AS (
    SELECT *, CASE WHEN is_live THEN [new_row['UnitPrice']] END AS state
    FROM keyed_events WHERE source_table = 'Products'
), turns AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY event_id)
)
SELECT product_id, count(state) OVER history AS version_number,
       event_id AS start_event_id, lead(event_id) OVER history AS end_event_id,
       source_timestamp AS start_date, lead(source_timestamp) OVER history AS end_date,
       state[1]::DECIMAL(19, 4) AS unit_price
FROM turns
WINDOW history AS (PARTITION BY product_id ORDER BY event_id)
QUALIFY is_live
