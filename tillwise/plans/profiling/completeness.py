"""Row counts and completeness metrics for raw tables and columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    length,
    when,
)

from tillwise.operators.rows import (
    COPIES,
    create_literal_df,
    count_copies,
    top_by_measure,
    union_by_name,
)
from tillwise.sources.schemas import RAW_COLUMNS
from tillwise.sources.tables import Source, open_tables

_ALL_COLUMNS = [
    (table, column) for table, columns in RAW_COLUMNS.items() for column in columns
]


def list_raw_columns(spark: SparkSession) -> DataFrame:
    """List each raw ``table_name`` and ``column_name``, with ``column_no`` as a compact shuffle key."""
    rows = (
        {"column_no": column_no, "table_name": table, "column_name": column}
        for column_no, (table, column) in enumerate(_ALL_COLUMNS)
    )
    return create_literal_df(
        spark, rows, "column_no int, table_name string, column_name string"
    )


def aggregate_per_column(
    df: DataFrame, table: str, *group_cols: Column, **aggregates: str
) -> DataFrame:
    """Aggregate every column of a table in a single scan, returning one row per column and group.

    Aggregates are SQL templates with ``{0}`` as the placeholder for the column name.
    """

    def build_metrics_struct(column: str) -> Column:
        agg_sql = ", ".join(
            f"{template.format(column)} AS {name}"
            for name, template in aggregates.items()
        )
        return expr(
            f"struct('{table}' AS table_name, '{column}' AS column_name, {agg_sql})"
        )

    column_metrics = array(*map(build_metrics_struct, RAW_COLUMNS[table]))
    return (
        df.groupBy(*group_cols)
        .agg(column_metrics.alias("lines"))
        .select(inline("lines"))
    )


def record_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows of the nine raw tables.

    The first check after a load. ``tabela`` is the table name and ``total_registros`` its row count.
    """
    raw = open_tables(spark, source)
    return union_by_name(
        raw[table].selectExpr(f"'{table}' AS tabela", "count(*) AS total_registros")
        for table in sorted(RAW_COLUMNS)
    )


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and non-null values in every raw column. Empty strings count as non-null.

    Returns one row per table and column, showing which columns need a default before use.
    """
    raw = open_tables(spark, source)
    return union_by_name(
        aggregate_per_column(raw[table], table, total="count(*)", filled="count({0})")
        for table in RAW_COLUMNS
    ).withColumn("nulls", col("total") - col("filled"))


def column_value_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each raw column's exact cardinality, blank count, string length range and mode.

    Reveals codes, placeholders and padding that null counts miss. Every distinct value
    is shuffled once; ``approx_distinct_profile`` is the cheaper alternative.
    """
    raw = open_tables(spark, source)

    def unpivot_table(table: str) -> DataFrame:
        columns = RAW_COLUMNS[table]
        column_offset = _ALL_COLUMNS.index((table, columns[0]))
        return (
            raw[table]
            .selectExpr(f"posexplode(array({', '.join(columns)})) AS (position, value)")
            .selectExpr(f"position + {column_offset} AS column_no", "value")
        )

    non_null_values = union_by_name(map(unpivot_table, RAW_COLUMNS)).filter(
        isnotnull("value")
    )
    is_blank = col("value").rlike(r"\A[ \t\r\n]*+\z")
    column_metrics = (
        count_copies(non_null_values, "column_no", "value")
        .groupBy("column_no")
        .agg(
            count("*").alias("distinct_values"),
            F.sum(when(is_blank, col(COPIES))).alias("blank_values"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
            top_by_measure("value", COPIES).alias("top"),
        )
    )
    return (
        list_raw_columns(spark)
        .join(column_metrics, "column_no", "left")
        .withColumns({"top_value": col("top.value"), "top_count": col("top")[COPIES]})
        .drop("column_no", "top")
        .fillna(0, ["distinct_values", "blank_values", "top_count"])
    )
