"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    count,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from tillwise.functions.statistics import has_variation
from tillwise.operators.kmeans import fit_kmeans
from tillwise.operators.lineage import temporary_table
from tillwise.plans.marts.rfm import compute_customer_rfm
from tillwise.plans.thresholds import AS_OF
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

NUM_CLUSTERS = 4
AXES = ("recency_z", "frequency_z", "monetary_z")


def _standardize_rfm(customers: DataFrame) -> DataFrame:
    features = (F.col("recency_days"), log("frequency"), log("monetary"))
    stats = customers.agg(
        *(
            struct(avg(col), when(has_variation(col), stddev_pop(col)))
            for col in features
        )
    ).first()
    return customers.withColumns(
        {
            name: (col - mean) / stddev if stddev else lit(0.0)
            for name, col, (mean, stddev) in zip(AXES, features, stats, strict=True)
        }
    )


def _relabel_by_spending(points: DataFrame, cluster_id: Column) -> Column:
    avg_spending = points.groupBy(cluster_id).agg(avg("monetary")).collect()
    sorted_ids = [
        label for label, _ in sorted(avg_spending, key=lambda row: (row[1], row[0]))
    ]
    return array_position(lit(sorted_ids).cast("array<long>"), cluster_id).cast("int")


def customer_rfm_clusters(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Cluster customers by standardized recency, log frequency and log monetary value.

    Clusters are numbered from 1 by ascending mean spending. Cluster sizes and feature means are
    written to ``marts.customer_cluster_centers``.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    rfm = compute_customer_rfm(open_tables(spark, source), as_of)
    with temporary_table(rfm) as customers:
        points = _standardize_rfm(customers)
        cluster = _relabel_by_spending(points, fit_kmeans(points, AXES, clusters))
        assignments = points.withColumn("cluster", cluster)
        centers = assignments.groupBy("cluster").agg(
            count("*").alias("people"),
            *(avg(name).alias(name) for name in points.columns[1:])
        )
        output_tables = warehouse.replace_all(
            {
                "marts.customer_clusters": lambda: assignments.drop(*AXES),
                "marts.customer_cluster_centers": lambda: centers,
            }
        )
    return output_tables["marts.customer_clusters"]
