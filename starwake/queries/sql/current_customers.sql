-- with: latest_events
SELECT customer_id, source_event_id, source_operation, source_timestamp,
       new_row['CompanyName'] AS company_name, new_row['ContactName'] AS contact_name,
       new_row['ContactTitle'] AS contact_title, new_row['Address'] AS address, new_row['City'] AS city,
       new_row['Region'] AS region, new_row['PostalCode'] AS postal_code, new_row['Country'] AS country,
       new_row['Phone'] AS phone, new_row['Fax'] AS fax
FROM latest_events
WHERE source_table = 'Customers' AND is_live
