-- with: typed_events
-- The events that have a business key.
SELECT * FROM typed_events WHERE business_key IS NOT NULL
