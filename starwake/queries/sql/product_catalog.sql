-- with: newest_products, newest_geographies
SELECT product_key, product_alternate_key AS product_id, product_name, category_name, unit_price, units_in_stock,
       company_name AS supplier_name, city AS supplier_city, country AS supplier_country
FROM newest_products p LEFT JOIN dim_suppliers USING (supplier_key) LEFT JOIN newest_geographies USING (geography_key)
WHERE p.is_deleted = 0 AND p.end_date IS NULL
