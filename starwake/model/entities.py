"""Change data capture (CDC) source tables and the typed fields of their row images."""

from collections.abc import Iterable
from dataclasses import dataclass

MONEY_TYPE = "decimal(19,4)"

# CDC operation codes: snapshot read, create, update, delete, truncate.
OPERATIONS = ("r", "c", "u", "d", "t")


@dataclass(frozen=True)
class Field:
    """A field in a JSON row image, with its target column name and Spark type."""

    name: str
    column: str
    type: str = "string"


@dataclass(frozen=True)
class Entity:
    """A CDC source table.

    ``subject`` is the business object identified by the first key field. The warehouse load
    rebuilds data at this grain: a change to an order line affects the whole order.
    """

    table: str
    subject: str
    key: tuple[Field, ...]
    attributes: tuple[Field, ...]

    @property
    def name(self) -> str:
        """The table name in snake case, such as ``order_details``."""
        return self.table.lower().replace(" ", "_")

    @property
    def fields(self) -> tuple[Field, ...]:
        """All declared fields, with key fields first."""
        return self.key + self.attributes

    @property
    def id_field(self) -> Field:
        """The field that identifies the subject."""
        return self.key[0]

    @property
    def key_columns(self) -> list[str]:
        """The business key column names."""
        return [field.column for field in self.key]

    @property
    def attribute_columns(self) -> list[str]:
        """The non-key column names."""
        return [field.column for field in self.attributes]

    def only(self, *columns: str) -> "Entity":
        """Return a copy with only the given attributes, so that the JSON parser skips the rest."""
        fields_by_column = {field.column: field for field in self.attributes}
        return Entity(
            self.table,
            self.subject,
            self.key,
            tuple(fields_by_column[name] for name in columns),
        )


def distinct_fields(fields: Iterable[Field]) -> tuple[Field, ...]:
    """Deduplicate fields from multiple entities so that they can all be parsed in a single pass."""
    unique_fields = tuple(dict.fromkeys(fields))
    if (
        not len(unique_fields)
        == len({f.name for f in unique_fields})
        == len({f.column for f in unique_fields})
    ):
        raise ValueError(
            "entities that share a field must agree on its name, column and type"
        )
    return unique_fields


def all_fields(entities: Iterable[Entity]) -> tuple[Field, ...]:
    """Return the distinct fields across the given entities."""
    return distinct_fields(field for entity in entities for field in entity.fields)


def key_fields(entities: Iterable[Entity]) -> tuple[Field, ...]:
    """Return the distinct key fields across the given entities."""
    return distinct_fields(field for entity in entities for field in entity.key)


CUSTOMER_ID = Field("CustomerID", "customer_id")
PRODUCT_ID = Field("ProductID", "product_id", "bigint")
ORDER_ID = Field("OrderID", "order_id", "bigint")
UNIT_PRICE = Field("UnitPrice", "unit_price", MONEY_TYPE)

CUSTOMERS = Entity(
    table="Customers",
    subject="customer",
    key=(CUSTOMER_ID,),
    attributes=(
        Field("CompanyName", "company_name"),
        Field("ContactName", "contact_name"),
        Field("ContactTitle", "contact_title"),
        Field("Address", "address"),
        Field("City", "city"),
        Field("Region", "region"),
        Field("PostalCode", "postal_code"),
        Field("Country", "country"),
        Field("Phone", "phone"),
        Field("Fax", "fax"),
    ),
)

PRODUCTS = Entity(
    table="Products",
    subject="product",
    key=(PRODUCT_ID,),
    attributes=(
        Field("ProductName", "product_name"),
        Field("SupplierID", "supplier_id", "bigint"),
        Field("CategoryID", "category_id", "bigint"),
        Field("QuantityPerUnit", "quantity_per_unit"),
        UNIT_PRICE,
        Field("UnitsInStock", "units_in_stock", "smallint"),
        Field("UnitsOnOrder", "units_on_order", "smallint"),
        Field("ReorderLevel", "reorder_level", "smallint"),
        Field("Discontinued", "discontinued", "boolean"),
    ),
)

ORDERS = Entity(
    table="Orders",
    subject="order",
    key=(ORDER_ID,),
    attributes=(
        CUSTOMER_ID,
        Field("EmployeeID", "employee_id", "bigint"),
        Field("OrderDate", "order_date", "timestamp"),
        Field("RequiredDate", "required_date", "timestamp"),
        Field("ShippedDate", "shipped_date", "timestamp"),
        Field("ShipVia", "ship_via", "bigint"),
        Field("Freight", "freight", MONEY_TYPE),
        Field("ShipName", "ship_name"),
        Field("ShipAddress", "ship_address"),
        Field("ShipCity", "ship_city"),
        Field("ShipRegion", "ship_region"),
        Field("ShipPostalCode", "ship_postal_code"),
        Field("ShipCountry", "ship_country"),
    ),
)

ORDER_DETAILS = Entity(
    table="Order Details",
    subject="order",
    key=(ORDER_ID, PRODUCT_ID),
    attributes=(
        UNIT_PRICE,
        Field("Quantity", "quantity", "smallint"),
        Field("Discount", "discount", "float"),
    ),
)

ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_DETAILS)

# Static lookup from CategoryID to name, because the source category table is not part of the CDC feed.
CATEGORY_NAMES = {
    1: "Beverages",
    2: "Condiments",
    3: "Confections",
    4: "Dairy Products",
    5: "Grains/Cereals",
    6: "Meat/Poultry",
    7: "Produce",
    8: "Seafood",
}
