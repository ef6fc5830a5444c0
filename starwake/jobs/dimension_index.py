"""A narrow warehouse index that maps business ids and addresses to every surrogate key ever associated with them.

A load looks up the candidate keys for its batch and reads only their versions. A stale entry only causes a few extra
versions to be read, so the index is append-only and jobs that write dimensions do not need to maintain it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.keys import address_hash
from starwake.model.entities import CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS
from starwake.model.star import (
    DIM_CUSTOMER,
    DIM_EMPLOYEES,
    DIM_GEOGRAPHY,
    DIM_PRODUCTS,
    DIM_SHIPPERS,
    DIM_SUPPLIERS,
    DIMENSION_INDEX,
    NON_CDC_DIMENSIONS,
)
from starwake.model.table import Table
from starwake.operators.frames import union_all
from starwake.operators.joins import filter_by_keys
from starwake.operators.ranges import (
    in_grouped_ranges_sql,
    in_ranges_sql,
    compute_ranges_by_group,
)
from starwake.plans.state import select_entity_rows
from starwake.sources.live_table import LiveTable
from starwake.sources.scratch import Materializer
from starwake.sources.store import Snapshot, Transaction

_INDEXED_TABLES = (DIM_GEOGRAPHY, DIM_CUSTOMER, DIM_PRODUCTS)
_INDEXED_PARTS = "indexed_parts"
_INDEX_ENTRIES = LiveTable(DIMENSION_INDEX, lambda entries: entries.distinct())


def get_candidate_versions(
    warehouse: Snapshot,
    affected_ids: DataFrame,
    source_rows: DataFrame,
    keep: Materializer,
) -> dict[str, DataFrame]:
    """Return, by table name, all versions of keys ever linked to an id or address the batch changes or references.

    Suppliers, employees and shippers have one row per key, so they are looked up by id without the index.
    """

    def get_affected_ids(subject: str) -> DataFrame:
        return affected_ids.filter(f"entity = '{subject}'")

    customers, orders, lines = (
        select_entity_rows(source_rows, entity)
        for entity in (CUSTOMERS, ORDERS, ORDER_DETAILS)
    )
    lookup_keys = union_all(
        [
            _select_lookup_keys(DIM_GEOGRAPHY, customers, address_hash()),
            _select_lookup_keys(DIM_GEOGRAPHY, orders, address_hash("ship_")),
            _select_lookup_keys(
                DIM_CUSTOMER,
                get_affected_ids(CUSTOMERS.subject),
                F.xxhash64("business_id"),
            ),
            _select_lookup_keys(DIM_CUSTOMER, orders, F.xxhash64("customer_id")),
            _select_lookup_keys(
                DIM_PRODUCTS,
                get_affected_ids(PRODUCTS.subject),
                F.col("business_id").try_cast("long"),
            ),
            _select_lookup_keys(DIM_PRODUCTS, lines, F.col("product_id")),
        ]
    )
    non_cdc_keys = union_all(
        [
            _select_lookup_keys(
                DIM_SUPPLIERS,
                select_entity_rows(source_rows, PRODUCTS),
                F.col("supplier_id"),
            ),
            _select_lookup_keys(DIM_EMPLOYEES, orders, F.col("employee_id")),
            _select_lookup_keys(DIM_SHIPPERS, orders, F.col("ship_via")),
        ]
    )
    index_entries = warehouse.read(DIMENSION_INDEX)
    if warehouse.parts_of(DIMENSION_INDEX):
        index_entries = index_entries.filter(
            in_grouped_ranges_sql(
                "dimension",
                "lookup",
                compute_ranges_by_group(lookup_keys, "dimension", "lookup"),
            )
        )
    matched_entries = filter_by_keys(
        index_entries.union(_unindexed_entries(warehouse)),
        lookup_keys.select("lookup", "dimension").distinct(),
    )
    candidate_keys = keep(
        matched_entries.select("dimension", "key").union(non_cdc_keys).distinct()
    )
    key_ranges = compute_ranges_by_group(candidate_keys, "dimension", "key")

    def read_candidates(table: Table) -> DataFrame:
        join_key = table.key[0] if table.versioned else table.alternate_key
        pruned_df = warehouse.read(table).filter(
            in_ranges_sql(join_key, key_ranges.get(table.name, []))
        )
        return filter_by_keys(
            pruned_df,
            candidate_keys.filter(f"dimension = '{table.name}'").selectExpr(
                f"key AS {join_key}"
            ),
        )

    return {
        table.name: read_candidates(table)
        for table in (*_INDEXED_TABLES, *NON_CDC_DIMENSIONS)
    }


def extend_index(transaction: Transaction) -> None:
    """Index the dimensions as of the start of the transaction. If all were rewritten, rebuild the index."""
    warehouse = transaction.base
    indexed_parts = set(warehouse.marks.get(_INDEXED_PARTS, []))
    parts = [part for table in _INDEXED_TABLES for part in warehouse.parts_of(table)]
    if indexed_parts.issuperset(parts):
        return
    entries = _unindexed_entries(warehouse).distinct()
    if indexed_parts.isdisjoint(parts):
        transaction.replace(DIMENSION_INDEX, entries.orderBy(*DIMENSION_INDEX.key))
    else:
        _INDEX_ENTRIES.merge(transaction, entries)
    transaction.set_mark(_INDEXED_PARTS, parts)


def _unindexed_entries(warehouse: Snapshot) -> DataFrame:
    indexed_parts = warehouse.marks.get(_INDEXED_PARTS, [])
    lookup_cols = (
        address_hash(),
        F.xxhash64(DIM_CUSTOMER.alternate_key),
        F.col(DIM_PRODUCTS.alternate_key),
    )

    def build_entries(table: Table, lookup_col: Column) -> DataFrame:
        parts = [
            part for part in warehouse.parts_of(table) if part not in indexed_parts
        ]
        return _select_lookup_keys(
            table,
            warehouse.store.read_parts(table, parts),
            lookup_col,
            F.col(*table.key).alias("key"),
        )

    return union_all(map(build_entries, _INDEXED_TABLES, lookup_cols))


def _select_lookup_keys(
    table: Table, df: DataFrame, lookup_col: Column, *extra_cols: Column
) -> DataFrame:
    return df.select(
        F.lit(table.name).alias("dimension"), lookup_col.alias("lookup"), *extra_cols
    )
