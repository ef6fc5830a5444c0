-- with: keyed_events
SELECT * EXCLUDE (is_low)
FROM (SELECT event_id, product_id, source_timestamp, new_row['UnitsInStock']::SMALLINT AS units_in_stock,
             new_row['ReorderLevel']::SMALLINT AS reorder_level,
             coalesce(is_live AND units_in_stock <= reorder_level, false) AS is_low
      FROM keyed_events WHERE source_table = 'Products')
QUALIFY is_low AND NOT lag(is_low, 1, false) OVER (PARTITION BY product_id ORDER BY event_id)
