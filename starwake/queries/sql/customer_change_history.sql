-- with: keyed_events
WITH states AS (
    SELECT *, CASE WHEN is_live THEN list_sort(map_entries(new_row)) END AS state
    FROM keyed_events WHERE source_table = 'Customers'
), turns AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY event_id)
)
SELECT customer_id, count(state) OVER history AS version_number,
       event_id AS start_event_id, lead(event_id) OVER history AS end_event_id,
       source_timestamp AS start_date, lead(source_timestamp) OVER history AS end_date,
       new_row['CompanyName'] AS company_name, new_row['ContactName'] AS contact_name,
       new_row['City'] AS city, new_row['Country'] AS country
FROM turns
WINDOW history AS (PARTITION BY customer_id ORDER BY event_id)
QUALIFY is_live
