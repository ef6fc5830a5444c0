-- The name and type of every declared image field.
SELECT source_table, unnest(names) AS field_name, field_type
FROM (VALUES
    ('Customers', 'string', ['CustomerID', 'CompanyName', 'ContactName', 'ContactTitle', 'Address', 'City',
                             'Region', 'PostalCode', 'Country', 'Phone', 'Fax']),
    ('Products', 'string', ['ProductName', 'QuantityPerUnit']),
    ('Products', 'bigint', ['ProductID', 'SupplierID', 'CategoryID']),
    ('Products', 'decimal', ['UnitPrice']),
    ('Products', 'smallint', ['UnitsInStock', 'UnitsOnOrder', 'ReorderLevel']),
    ('Products', 'boolean', ['Discontinued']),
    ('Orders', 'string', ['CustomerID', 'ShipName', 'ShipAddress', 'ShipCity', 'ShipRegion', 'ShipPostalCode',
                          'ShipCountry']),
    ('Orders', 'bigint', ['OrderID', 'EmployeeID', 'ShipVia']),
    ('Orders', 'timestamp', ['OrderDate', 'RequiredDate', 'ShippedDate']),
    ('Orders', 'decimal', ['Freight']),
    ('Order Details', 'bigint', ['OrderID', 'ProductID']),
    ('Order Details', 'decimal', ['UnitPrice']),
    ('Order Details', 'smallint', ['Quantity']),
    ('Order Details', 'float', ['Discount'])
) AS declared(source_table, field_type, names)
