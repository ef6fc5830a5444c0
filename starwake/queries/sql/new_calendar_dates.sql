-- with: current_lines, load_position
WITH affected AS (
    SELECT unnest([old_row['OrderID'], new_row['OrderID']])::BIGINT AS order_id
    FROM typed_events WHERE event_id > (SELECT watermark FROM load_position)
), needed AS (
    SELECT DISTINCT
        epoch_ms(unnest([new_row['OrderDate'], new_row['RequiredDate'], new_row['ShippedDate']])::BIGINT)::DATE AS d
    FROM latest_events SEMI JOIN affected USING (order_id) SEMI JOIN current_lines USING (order_id)
    WHERE source_table = 'Orders'
)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS full_date, year(d)::INT AS calendar_year,
       quarter(d)::INT AS calendar_season, ['Winter', 'Spring', 'Summer', 'Autumn'][quarter(d)] AS season_name,
       month(d)::INT AS month_number, monthname(d) AS month_name, day(d)::INT AS day_number,
       isodow(d)::INT AS day_of_week, dayname(d) AS day_of_week_name
FROM needed
WHERE d IS NOT NULL AND strftime(d, '%Y%m%d')::BIGINT NOT IN (SELECT date_key FROM dim_date)
