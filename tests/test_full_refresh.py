"""Tests for full refreshes from a snapshot and subsequent load initialization."""

import json
from decimal import Decimal

import pytest

from starwake.jobs.compaction import compact_log
from starwake.jobs.control import initialize_load_control
from starwake.model.star import DIM_PRODUCTS, DIM_SHIPPERS, FACT_ORDERS
from starwake.sources.mapped import ColumnMap
from starwake.sources.snapshots import DatabaseSnapshot, FileSnapshot
from starwake.sources.tables import DataFrameSnapshot
from starwake.sources.warehouse import last_insert_seq
from tests.support.builders import MARCH, fact
from tests.support.rows import parse_utc, frame, collect_sorted_tuples


def make_fact_source(spark, *facts):
    return DataFrameSnapshot(
        spark, {FACT_ORDERS.name: frame(spark, FACT_ORDERS, facts)}
    )


EXPORTS = {
    "csv": "ProductKey,ProductAlternateKey,SupplierKey,ProductName,CategoryName,QuantityPerUnit,UnitPrice,UnitsInStock,"
    "UnitsOnOrder,ReorderLevel,Discontinued,Startdate,Enddate,Photo\n"
    '1,5,,"Tea, ""green""",,,2.5,3,0,0,1,2025-03-01 00:00:00,,x\n',
    "json": '{"ProductKey":1,"ProductAlternateKey":5,"ProductName":"Tea, \\"green\\"","UnitPrice":2.5,'
    '"Discontinued":true,"Startdate":"2025-03-01T02:00:00+02:00","Photo":"x"}\n',
}


@pytest.mark.parametrize("file_format", EXPORTS)
def test_file_snapshot_applies_declared_schema(spark, tmp_path, file_format):
    (tmp_path / "DimProducts").write_text(EXPORTS[file_format])
    products_df = FileSnapshot(spark, str(tmp_path), file_format).active(DIM_PRODUCTS)
    assert dict(products_df.dtypes) == DIM_PRODUCTS.types
    actual = collect_sorted_tuples(
        products_df,
        "product_name",
        "supplier_key",
        "unit_price",
        "discontinued",
        "start_date",
        "end_date",
    )
    assert actual == [('Tea, "green"', None, Decimal("2.5"), 1, MARCH, None)]


# One row per source table, with columns in warehouse schema order.
FULL_EXPORT = {
    "DimDate": "DateKey=20250301 FullDateAlternateKey=2025-03-01 CalendarYear=2025 CalendarSeason=1 SeasonName=Winter "
    "MonthNumberOfYear=3 MonthName=March DayNumberOfMonth=1 DayOfWeek=6 DayOfWeekName=Saturday",
    "DimGeography": "GeographyKey=1 Country=Germany Region=South City=Ulm PostalCode=089 Address=Mill",
    "DimCustomer": "CustomerKey=2 CustomerAlternateKey=ANNA GeographyKey=1 CompanyName=Pantry ContactName=Anna "
    "ContactTitle=Owner Phone=01 Fax=02 Startdate=2020-01-01 Enddate=2030-01-01",
    "DimEmployees": "EmployeeKey=3 ParentEmployeeKey=30 EmployeeAlternateKey=31 ReportsTo=32 GeographyKey=1 "
    "FirstName=Bo LastName=Li Title=Clerk TitleOfCourtesy=Dr BirthDate=1980-01-01 HireDate=2001-01-01 HomePhone=03 "
    "Extension=04 Notes=None PhotoPath=bo.png Startdate=2020-01-01 Enddate=2030-01-01",
    "DimSuppliers": "SupplierKey=4 SupplierAlternateKey=41 GeographyKey=1 CompanyName=Leaves ContactName=Cy "
    "ContactTitle=Agent Phone=05 Fax=06 HomePage=leaves.example Startdate=2020-01-01 Enddate=2030-01-01",
    "DimProducts": "ProductKey=5 ProductAlternateKey=51 SupplierKey=4 ProductName=Tea CategoryName=Beverages "
    "QuantityPerUnit=box UnitPrice=2.5000 UnitsInStock=7 UnitsOnOrder=8 ReorderLevel=9 Discontinued=1 "
    "Startdate=2020-01-01 Enddate=2030-01-01",
    "DimShippers": "ShipperKey=6 ShipperAlternateKey=61 CompanyName=Swift Phone=07",
    "DimTerritories": "TerritoryKey=7 TerritoryAlternateKey=071 RegionDescription=South TerritoryDescription=Alb "
    "Startdate=2020-01-01 Enddate=2030-01-01",
    "FactEmployeeTerritories": "EmployeeKey=3 TerritoryKey=7",
    "FactOrders": "OrderID=100 GeographyKey=1 ProductKey=5 CustomerKey=2 EmployeeKey=3 ShipperKey=6 "
    "OrderdateKey=20250301 RequiredDateKey=20250303 ShippedDateKey=20250302 Freight=1.5000 ShipName=Anna "
    "UnitPrice=2.0000 Quantity=3 Discount=0.25 OrderDate=2025-03-01 ShippedDate=2025-03-02 RequiredDate=2025-03-03",
}


def test_database_snapshot_partitions_reads_by_key_range(spark):
    requests = []

    class RecordingSnapshot(DatabaseSnapshot):
        def load(self, options):
            requests.append(options)
            return spark.sql("SELECT 3, 900")

    RecordingSnapshot(spark, {"url": "jdbc:made-up"}, connections=4).fetch(FACT_ORDERS)
    partition_options = {
        "partitionColumn": "OrderID",
        "lowerBound": 3,
        "upperBound": 900,
        "numPartitions": 4,
    }
    assert {
        "url": "jdbc:made-up",
        "dbtable": "dbo.FactOrders",
        **partition_options,
    }.items() <= requests[-1].items()

    RecordingSnapshot(spark, {}).query(
        ColumnMap("Carriers", {"shipper_key": "Id"}).as_query(), DIM_SHIPPERS
    )
    assert (
        requests[-1]["dbtable"]
        == "(SELECT Id AS shipper_key FROM dbo.Carriers) source_rows"
    )
    assert requests[-1]["partitionColumn"] == "shipper_key"
