"""Location and customer dimensions, with one row per key to prevent join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
)

from tillwise.functions.parsing import timestamp
from tillwise.operators.joins import salted_join
from tillwise.operators.rows import top_by_measure, union_by_name
from tillwise.operators.skew import find_hot_keys
from tillwise.plans.staging.cleaning import clean_rows
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse


def get_valid_geolocations(raw: Tables) -> DataFrame:
    """Return the distinct in-country points as ``zip_code_prefix, lat, lng, city, state``."""
    points = clean_rows(raw, "geolocation")
    return points.toDF(*(name.removeprefix("geolocation_") for name in points.columns))


def zip_dimension(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate the points of each zip prefix to their centroid and most frequent city and state.

    Customers and sellers can be joined to ``marts.dim_location`` without fan-out.
    """
    location_totals = (
        get_valid_geolocations(open_tables(spark, source))
        .groupBy("zip_code_prefix", "city", "state")
        .agg(
            count("*").alias("points"),
            F.sum("lat").alias("lat"),
            F.sum("lng").alias("lng"),
        )
    )
    # Each point is counted twice, once per grouping set. The means are unaffected.
    subtotals = location_totals.groupingSets(
        [["zip_code_prefix", "city"], ["zip_code_prefix", "state"]],
        "zip_code_prefix",
        "city",
        "state",
    ).agg(*(F.sum(name).alias(name) for name in ("points", "lat", "lng")))
    locations = subtotals.groupBy("zip_code_prefix").agg(
        expr("sum(points) div 2").alias("points"),
        (F.sum("lat") / F.sum("points")).alias("lat"),
        (F.sum("lng") / F.sum("points")).alias("lng"),
        top_by_measure("city", "points")["city"].alias("city"),
        top_by_measure("state", "points")["state"].alias("state"),
    )
    return get_or_create_warehouse(spark, warehouse).replace(
        "marts.dim_location", locations
    )


def customer_dimension(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build one row per unique customer, with their purchase history and latest address.

    The source exports assign a new ``customer_id`` for every order, so only ``marts.dim_person``
    identifies repeat customers.
    """
    raw = open_tables(spark, source)
    customers = clean_rows(raw, "customers").filter(isnotnull("customer_unique_id"))
    orders = (
        raw["orders"]
        .filter(isnotnull("order_id"))
        .select(
            "order_id",
            "customer_id",
            timestamp("order_purchase_timestamp").alias("purchase"),
        )
    )
    customer_orders = salted_join(
        orders, customers, "customer_id", find_hot_keys(raw["orders"], "customer_id")
    )
    # Use a union to keep customers without orders: an outer join could not salt a hot customer key.
    history = union_by_name([customer_orders, customers])
    address_columns = {
        name: col(f"customer_{name}") for name in ("zip_code_prefix", "city", "state")
    }
    latest_record = F.max(struct("purchase", "customer_id", *address_columns.values()))
    unique_customers = history.groupBy("customer_unique_id").agg(
        count_if(isnull("order_id")).alias("customer_ids"),
        count_distinct("order_id").alias("orders"),
        F.min("purchase").alias("first_purchase"),
        F.max("purchase").alias("last_purchase"),
        *(latest_record[f"customer_{name}"].alias(name) for name in address_columns),
    )
    return get_or_create_warehouse(spark, warehouse).replace(
        "marts.dim_person", unique_customers
    )
