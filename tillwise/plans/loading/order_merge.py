"""Incrementally upsert order exports into the order table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from tillwise.operators.lineage import temporary_table
from tillwise.operators.rows import union_by_name
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.schemas import RAW_COLUMNS
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

ORDER_VERSIONS = "staging.order_versions"
UNIDENTIFIED_ORDERS = "audit.unidentified_orders"

# The latest export takes precedence. Ties are broken by the later order lifecycle stages first.
VERSION_ORDER = ("exported_at", *reversed(RAW_COLUMNS["orders"][1:]))

_EXPORT_COLUMNS = (*RAW_COLUMNS["orders"], "exported_at")
_REPLACED_SCHEMA = "struct<order_status: string, order_purchase_timestamp: string>"


def _to_export_schema(orders: DataFrame) -> DataFrame:
    """Add a null ``exported_at`` to raw orders so that any update supersedes them."""
    return orders.withColumn("exported_at", lit(None).cast("timestamp_ntz"))


class OrderVersions(KeyedTable):
    """History of the versions applied to each order.

    ``change`` records the change type. ``replaced`` holds the previous version's status and
    purchase timestamp, so that version can be retracted from aggregates.
    """

    def __init__(self, warehouse: Warehouse, table: str = ORDER_VERSIONS) -> None:
        super().__init__(warehouse, table, "order_id", VERSION_ORDER)

    def start_from(self, orders: DataFrame) -> None:
        """Overwrite the table with the latest version of each raw order."""
        initial_metadata = {
            "change": lit("unchanged"),
            "replaced": lit(None).cast(_REPLACED_SCHEMA),
        }
        self.reset(self.newest(_to_export_schema(orders)).withColumns(initial_metadata))

    def merge(self, updates: DataFrame, label: str) -> DataFrame:
        """Append and return the updates that add an order or supersede its current version.

        The maximum version is always kept, so merges are idempotent and independent of batch order.
        """
        if label in self.warehouse.labels(self.table):
            return self.warehouse.read_part(self.table, label)
        self.compact_if_due()
        version = struct(*VERSION_ORDER)
        change_type = when(col("change") != "inserted", "updated").otherwise("inserted")
        previous_values = struct("order_status", "order_purchase_timestamp").alias(
            "replaced"
        )
        with temporary_table(self.newest(updates)) as latest_updates, self.current_for(
            latest_updates
        ) as current_df:
            current_versions = current_df.select(
                "order_id", version.alias("held"), "change", previous_values
            )
            upserts_df = latest_updates.join(
                current_versions, "order_id", "left"
            ).filter(isnull("held") | (version > col("held")))
            changes_df = upserts_df.select(
                *_EXPORT_COLUMNS, change_type.alias("change"), "replaced"
            )
            return self.append(changes_df, label)


def _quarantine_unidentified_orders(
    warehouse: Warehouse, exports: DataFrame, label: str
) -> None:
    """Quarantine distinct rows with a null ``order_id``, skipping those already quarantined."""
    unidentified_df = exports.filter(isnull("order_id")).distinct()
    if warehouse.exists(UNIDENTIFIED_ORDERS):
        unidentified_df = unidentified_df.subtract(warehouse.read(UNIDENTIFIED_ORDERS))
    warehouse.append(UNIDENTIFIED_ORDERS, unidentified_df, label)


def order_upsert(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert updates into the order table, initializing it from the raw orders on the first run.

    ``change`` indicates whether an order is only in the updates (inserted), in both (updated) or
    only in the raw table (unchanged). Rows with a null ID are deduplicated and quarantined.
    Subsequent runs read only the updates and write only the changed orders.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    tables = open_tables(spark, source)
    label = uuid.uuid4().hex
    versions = OrderVersions(warehouse)
    updates = tables["order_updates"]
    if versions.exists():
        _quarantine_unidentified_orders(warehouse, updates, label)
    else:
        _quarantine_unidentified_orders(
            warehouse,
            union_by_name([_to_export_schema(tables["orders"]), updates]),
            label,
        )
        versions.start_from(tables["orders"])
    versions.merge(updates, label)
    return versions.current().drop("replaced")
