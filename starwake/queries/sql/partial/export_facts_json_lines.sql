-- with: sales
SELECT order_id, product_key,
       list_count(list_value(UNPACK(COLUMNS(* EXCLUDE (insert_seq, order_month, revenue))::VARCHAR))) AS members,
       ship_name, unit_price::VARCHAR AS unit_price_text,
       strftime(order_date, '%Y-%m-%dT%H:%M:%S.%g+00:00') AS order_date_text
FROM sales
