"""Key uniqueness and referential integrity checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    xxhash64,
)

from tillwise.operators.joins import lookup_join
from tillwise.operators.lineage import materialize
from tillwise.operators.rows import (
    COPIES,
    create_literal_df,
    count_copies,
    union_by_name,
)
from tillwise.sources.schemas import (
    ENTITY_TABLES,
    RAW_COLUMNS,
    FOREIGN_KEYS,
    first_column,
)
from tillwise.sources.tables import Source, open_tables

# Number of leading columns that form each table's expected primary key.
KEY_COLUMN_COUNTS = {
    **dict.fromkeys(ENTITY_TABLES, 1),
    "order_reviews": 1,
    "order_items": 2,
    "order_payments": 2,
}


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate rows by ID in the entity tables. Rows with a null ID also count as duplicates.

    Returns one row each for customers, orders, products and sellers, named in ``tabela``. A nonzero
    ``duplicatas`` means that a join on the ID can fan out.
    """
    raw = open_tables(spark, source)
    return union_by_name(
        raw[table].selectExpr(
            f"'{table}' AS tabela",
            "count(*) AS total",
            f"count(DISTINCT {first_column(table)}) AS unique_ids",
        )
        for table in ENTITY_TABLES
    ).withColumn("duplicatas", col("total") - col("unique_ids"))


def orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List foreign key values with no parent row, including nulls, so they can be fixed upstream.

    Parent and child rows are unioned and grouped by key instead of joined. All six relationships
    share one shuffle, and hot keys on either side are reduced by map-side aggregation.
    """
    raw = open_tables(spark, source)
    parents = (
        raw[table]
        .selectExpr(f"{parent_no} AS parent_no", f"{first_column(table)} AS key")
        .filter("key IS NOT NULL")
        for parent_no, table in enumerate(ENTITY_TABLES)
    )
    children = (
        raw[child].selectExpr(
            f"{ENTITY_TABLES.index(parent)} AS parent_no",
            f"{key} AS key",
            f"{relation_no} AS relation_no",
        )
        for relation_no, (child, parent, key) in enumerate(FOREIGN_KEYS)
    )
    reference_counts = {
        relation.label: count_if(col("relation_no") == relation_no).alias(
            relation.label
        )
        for relation_no, relation in enumerate(FOREIGN_KEYS)
    }
    return (
        union_by_name([*children, *parents])
        .groupBy("parent_no", "key")
        .agg(
            bool_or(isnull("relation_no")).alias("has_parent"),
            *reference_counts.values(),
        )
        .filter("NOT has_parent")
        .unpivot("key", list(reference_counts), "relation", "child_rows")
        .filter("child_rows > 0")
        .select("relation", col("key").alias("missing_key"), "child_rows")
    )


def orphan_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphaned child rows for each of the six foreign key relationships.

    ``relacionamento`` names the relationship as ``child -> parent``, and ``registros_orfaos`` is the
    number of rows that an inner join on that key would drop.
    """
    zero_counts = (
        {"relation": relation.label, "child_rows": 0} for relation in FOREIGN_KEYS
    )
    return (
        create_literal_df(spark, zero_counts, "relation string, child_rows bigint")
        .unionByName(orphan_keys(spark, source).drop("missing_key"))
        .groupBy(col("relation").alias("relacionamento"))
        .agg(F.sum("child_rows").alias("registros_orfaos"))
    )


def _to_common_schema(df: DataFrame, table: str) -> DataFrame:
    """Map a table to the common schema: table name, up to two key columns and ``field_0`` onwards."""
    num_key_cols = KEY_COLUMN_COUNTS[table]
    key_cols = RAW_COLUMNS[table][:num_key_cols]
    value_cols = RAW_COLUMNS[table][num_key_cols:]
    return df.dropna(subset=key_cols).selectExpr(
        f"'{table}' AS table_name",
        *(f"{name} AS key_{i}" for i, name in enumerate(key_cols, start=1)),
        *(f"{name} AS field_{i}" for i, name in enumerate(value_cols)),
    )


def _conflicting_column_name(position: int) -> Column:
    """Build an aggregate returning the original name of ``field_<position>`` if a key's values differ."""
    field = f"field_{position}"
    when_clauses = " ".join(
        f"WHEN '{table}' THEN '{RAW_COLUMNS[table][num_key_cols + position]}'"
        for table, num_key_cols in KEY_COLUMN_COUNTS.items()
        if num_key_cols + position < len(RAW_COLUMNS[table])
    )
    has_conflict = f"min({field}) < max({field}) OR count({field}) NOT IN (0, count(*))"
    return expr(f"CASE WHEN {has_conflict} THEN CASE table_name {when_clauses} END END")


def conflicting_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate keys, distinguishing exact duplicates from conflicting versions.

    Returns one row per table and key. A single version means harmless exact duplicates; otherwise
    ``differing_columns`` lists the columns that conflict.

    A first pass shuffles only key hashes to find candidate duplicates; only those rows are compared.
    """
    raw = open_tables(spark, source)
    key_cols = ["table_name", "key_1", "key_2"]
    all_rows = union_by_name(
        _to_common_schema(raw[table], table) for table in KEY_COLUMN_COUNTS
    )
    hashed = all_rows.withColumn("key_hash", xxhash64(*key_cols))
    duplicate_hashes = (
        count_copies(hashed, "key_hash").filter(col(COPIES) > 1).drop(COPIES)
    )
    candidates = lookup_join(hashed, materialize(duplicate_hashes), "key_hash")
    conflict_exprs = map(
        _conflicting_column_name, range(len(all_rows.columns) - len(key_cols))
    )
    return (
        count_copies(candidates, *all_rows.columns)
        .groupBy(*key_cols)
        .agg(
            F.sum(COPIES).alias("row_count"),
            count("*").alias("versions"),
            concat_ws(",", *conflict_exprs).alias("differing_columns"),
        )
        .filter("row_count > 1")
    )
