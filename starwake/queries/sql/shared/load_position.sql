-- The watermark, as one row.
SELECT coalesce(max(event_id), 0) AS watermark FROM cdc_events WHERE processed
