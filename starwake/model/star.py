"""The star schema: eight dimensions, two fact tables, their foreign keys and auxiliary load tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from starwake.model.staging import CDC_EVENTS
from starwake.model.table import Table

ADDRESS_COLUMNS = ("country", "region", "city", "postal_code", "address")
ORDER_DATE_COLUMNS = ("order_date", "required_date", "shipped_date")
# Partition column for compacted facts.
ORDER_MONTH = "order_month"

_AUDIT_DDL = "updated_at timestamp, is_deleted int"
_VALIDITY_DDL = "start_date timestamp, end_date timestamp"
_CONTACT_DDL = "company_name string, contact_name string, contact_title string, phone string, fax string"

DIM_DATE = Table(
    "dim_date",
    "date_key bigint, full_date date, calendar_year int, calendar_season int, season_name string, "
    "month_number int, month_name string, day_number int, day_of_week int, day_of_week_name string",
    key=("date_key",),
)

DIM_GEOGRAPHY = Table(
    "dim_geography",
    "insert_seq bigint, geography_key bigint, country string, region string, city string, "
    f"postal_code string, address string, {_AUDIT_DDL}",
    key=("geography_key",),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    "insert_seq bigint, customer_key bigint, customer_alternate_key string, geography_key bigint, "
    f"{_CONTACT_DDL}, {_VALIDITY_DDL}, {_AUDIT_DDL}",
    key=("customer_key",),
    alternate_key="customer_alternate_key",
)

DIM_EMPLOYEES = Table(
    "dim_employees",
    "employee_key bigint, parent_employee_key bigint, employee_alternate_key bigint, reports_to bigint, "
    "geography_key bigint, first_name string, last_name string, title string, title_of_courtesy string, "
    "birth_date timestamp, hire_date timestamp, home_phone string, extension string, notes string, "
    f"photo_path string, {_VALIDITY_DDL}, {_AUDIT_DDL}",
    key=("employee_key",),
    alternate_key="employee_alternate_key",
)

DIM_SUPPLIERS = Table(
    "dim_suppliers",
    f"supplier_key bigint, supplier_alternate_key bigint, geography_key bigint, {_CONTACT_DDL}, "
    f"home_page string, {_VALIDITY_DDL}, {_AUDIT_DDL}",
    key=("supplier_key",),
    alternate_key="supplier_alternate_key",
)

DIM_PRODUCTS = Table(
    "dim_products",
    "insert_seq bigint, product_key bigint, product_alternate_key bigint, supplier_key bigint, "
    "product_name string, category_name string, quantity_per_unit string, unit_price decimal(19,4), "
    "units_in_stock smallint, units_on_order smallint, reorder_level smallint, discontinued int, "
    f"{_VALIDITY_DDL}, {_AUDIT_DDL}",
    key=("product_key",),
    alternate_key="product_alternate_key",
)

DIM_SHIPPERS = Table(
    "dim_shippers",
    f"shipper_key bigint, shipper_alternate_key bigint, company_name string, phone string, {_AUDIT_DDL}",
    key=("shipper_key",),
    alternate_key="shipper_alternate_key",
)

DIM_TERRITORIES = Table(
    "dim_territories",
    "territory_key bigint, territory_alternate_key string, region_description string, "
    f"territory_description string, {_VALIDITY_DDL}, {_AUDIT_DDL}",
    key=("territory_key",),
    alternate_key="territory_alternate_key",
)

FACT_EMPLOYEE_TERRITORIES = Table(
    "fact_employee_territories",
    f"employee_key bigint, territory_key bigint, {_AUDIT_DDL}",
    key=("employee_key", "territory_key"),
)

FACT_ORDERS = Table(
    "fact_orders",
    "insert_seq bigint, order_id bigint, geography_key bigint, product_key bigint, customer_key bigint, "
    "employee_key bigint, shipper_key bigint, order_date_key bigint, required_date_key bigint, "
    "shipped_date_key bigint, freight decimal(19,4), ship_name string, unit_price decimal(19,4), "
    "quantity int, discount float, order_date timestamp, shipped_date timestamp, "
    f"required_date timestamp, {_AUDIT_DDL}",
    key=("order_id", "product_key"),
)

STAR_TABLES = (
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_CUSTOMER,
    DIM_EMPLOYEES,
    DIM_SUPPLIERS,
    DIM_PRODUCTS,
    DIM_SHIPPERS,
    DIM_TERRITORIES,
    FACT_EMPLOYEE_TERRITORIES,
    FACT_ORDERS,
)

# Tables loaded from the CDC feed, in dependency order: dimensions before facts.
CDC_TARGET_TABLES = (DIM_GEOGRAPHY, DIM_DATE, DIM_CUSTOMER, DIM_PRODUCTS, FACT_ORDERS)
# Dimensions referenced by facts and products but not included in the CDC feed.
NON_CDC_DIMENSIONS = (DIM_SUPPLIERS, DIM_EMPLOYEES, DIM_SHIPPERS)


def get_star_tables(names: Iterable[str]) -> list[Table]:
    """Look up star schema tables by name."""
    tables_by_name = {table.name: table for table in STAR_TABLES}
    try:
        return [tables_by_name[name] for name in names]
    except KeyError as error:
        raise ValueError(f"the warehouse has no table {error}") from None


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``table`` that references the key of ``dimension``."""

    table: Table
    column: str
    dimension: Table


FACT_DIMENSION_KEYS = (
    ForeignKey(FACT_ORDERS, "product_key", DIM_PRODUCTS),
    ForeignKey(FACT_ORDERS, "customer_key", DIM_CUSTOMER),
    ForeignKey(FACT_ORDERS, "employee_key", DIM_EMPLOYEES),
    ForeignKey(FACT_ORDERS, "shipper_key", DIM_SHIPPERS),
    ForeignKey(FACT_ORDERS, "geography_key", DIM_GEOGRAPHY),
)

FACT_KEYS = (
    *FACT_DIMENSION_KEYS,
    *(ForeignKey(FACT_ORDERS, f"{role}_key", DIM_DATE) for role in ORDER_DATE_COLUMNS),
)

FOREIGN_KEYS = (
    *FACT_KEYS,
    ForeignKey(DIM_CUSTOMER, "geography_key", DIM_GEOGRAPHY),
    ForeignKey(DIM_SUPPLIERS, "geography_key", DIM_GEOGRAPHY),
    ForeignKey(DIM_EMPLOYEES, "geography_key", DIM_GEOGRAPHY),
    ForeignKey(DIM_EMPLOYEES, "parent_employee_key", DIM_EMPLOYEES),
    ForeignKey(DIM_PRODUCTS, "supplier_key", DIM_SUPPLIERS),
    ForeignKey(FACT_EMPLOYEE_TERRITORIES, "employee_key", DIM_EMPLOYEES),
    ForeignKey(FACT_EMPLOYEE_TERRITORIES, "territory_key", DIM_TERRITORIES),
)

UNSUPPORTED_EVENTS = Table("unsupported_events", CDC_EVENTS.ddl, key=CDC_EVENTS.key)

UNRESOLVED_LOOKUPS = Table(
    "unresolved_lookups",
    "entity string, order_id bigint, product_id bigint, missing_id string",
    key=("entity", "order_id", "product_id"),
)

QUARANTINED_LINES = Table(
    "quarantined_lines",
    "table_name string, reason string, json_line string, created_at timestamp",
)

IMPORTED_FILES = Table(
    "imported_files",
    "table_name string, file_path string, file_size bigint, file_modification_time timestamp",
)

DIMENSION_INDEX = Table(
    "dimension_index",
    "dimension string, lookup bigint, key bigint",
    key=("dimension", "lookup", "key"),
)

# Counts from the last validation run, per check and missing key. The next run updates them incrementally.
VALIDATION_FINDINGS = Table(
    "validation_findings", "check_name string, key bigint, observed bigint"
)

VALIDATION_REPORTS = Table(
    "validation_reports",
    "suite string, warehouse_version bigint, checked_at timestamp, check_name string, observed bigint, "
    "expected bigint, passed boolean",
    key=("suite", "warehouse_version", "check_name"),
)

DASHBOARD_PANELS = Table(
    "dashboard_panels",
    "panel string, label string, amount double",
    key=("panel", "label"),
)

MONTHLY_SKETCHES = Table(
    "monthly_sketches",
    "order_month date, country string, line_count bigint, orders binary, customers binary",
    key=("order_month", "country"),
)
