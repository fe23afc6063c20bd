"""Register a warehouse in the Spark catalog for SQL and BI tools, with one namespace per layer."""

from functools import partial
from threading import Lock

from pyspark.sql import DataFrame

from tillwise.session import run_concurrently
from tillwise.sources.warehouse import LAYERS, Warehouse

# The default namespace is session state, so it is shared by all threads using the session.
_default_namespace_lock = Lock()


def get_namespace(warehouse: Warehouse, layer: str) -> str:
    return f"{warehouse.name}_{layer}"


def create_namespaces(warehouse: Warehouse) -> None:
    """Create the namespaces that do not exist yet."""
    for layer, comment in LAYERS.items():
        warehouse.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) COMMENT :comment LOCATION :location",
            args={
                "name": get_namespace(warehouse, layer),
                "comment": comment,
                "location": f"{warehouse.root}/{layer}",
            },
        )


def _register_external_table(warehouse: Warehouse, table: str) -> None:
    """Create or replace an external table. Dropping the old table does not delete its files."""
    spark = warehouse.spark
    layer, _, short_name = table.partition(".")
    name = f"{get_namespace(warehouse, layer)}.{short_name}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is in the catalog but does not belong to this warehouse"
            )
        spark.sql(f"DROP TABLE {name}")
    parents, folders = zip(
        *(path.rsplit("/", 1) for path in warehouse.folders(table)), strict=True
    )
    pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
    schema = warehouse.read(table).schema
    spark.catalog.createTable(name, f"{parents[0]}/{pattern}", "parquet", schema)


def publish_tables(warehouse: Warehouse) -> None:
    """Register the current version of every warehouse table in the catalog."""
    create_namespaces(warehouse)
    tables = (table for layer in LAYERS for table in warehouse.tables(layer))
    run_concurrently(
        warehouse.spark,
        {
            table: partial(_register_external_table, warehouse, table)
            for table in tables
        },
    )


def list_tables(warehouse: Warehouse) -> dict[str, list[str]]:
    """Return the table names registered in the catalog for each warehouse namespace."""
    spark = warehouse.spark
    namespace_pattern = "|".join(get_namespace(warehouse, layer) for layer in LAYERS)
    return {
        namespace: sorted(
            table.tableName
            for table in spark.sql(f"SHOW TABLES IN {namespace}").collect()
            if not table.isTemporary
        )
        for (namespace,) in spark.sql(
            f"SHOW NAMESPACES LIKE '{namespace_pattern}'"
        ).collect()
    }


def use_layer(warehouse: Warehouse, layer: str) -> None:
    """Set a layer as the session's default namespace for unqualified table names."""
    with _default_namespace_lock:
        warehouse.spark.catalog.setCurrentDatabase(get_namespace(warehouse, layer))


def run_query(warehouse: Warehouse, statement: str, layer: str = "raw") -> DataFrame:
    """Run SQL on the published tables, resolving unqualified table names in ``layer``.

    Column names in the result are always lowercased.
    """
    catalog = warehouse.spark.catalog
    with _default_namespace_lock:
        previous_namespace = catalog.currentDatabase()
        catalog.setCurrentDatabase(get_namespace(warehouse, layer))
        try:
            result_df = warehouse.spark.sql(statement)
        finally:
            catalog.setCurrentDatabase(previous_namespace)
    return result_df.toDF(*map(str.lower, result_df.columns))
