"""Freight cost analysis by category and shipping distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, floor, struct

from tillwise.functions.exact import difference, exact_ratio, percent, ratio
from tillwise.functions.geo import haversine_km
from tillwise.operators.joins import lookup_join, salted_join
from tillwise.operators.lineage import materialize
from tillwise.operators.rows import max_value_per_key
from tillwise.operators.skew import find_hot_keys
from tillwise.plans.marts.dimensions import get_valid_geolocations
from tillwise.plans.sold_items import (
    get_categorized_sales,
    filter_delivered_orders,
    sales_total_aggs,
    sold_items,
    with_seller,
)
from tillwise.plans.thresholds import FREIGHT_ADJUST_PCT, FREIGHT_FLAG_PCT
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

DISTANCE_BAND_KM = 250


def freight_margins(sales: DataFrame) -> DataFrame:
    """Compute freight-to-revenue metrics per category. Flag thresholds are exclusive."""
    revenue = col("revenue")
    freight = col("freight")
    freight_pct = exact_ratio(freight, revenue, 100)
    freight_over_price_count = count_if(col("freight_value") > col("price"))
    return (
        sales.groupBy("category")
        .agg(
            *sales_total_aggs(),
            freight_over_price_count.alias("items_freight_over_price"),
        )
        .select(
            "category",
            "items",
            "revenue",
            "freight",
            difference(revenue, freight).alias("net_of_freight"),
            freight_pct.alias("freight_ratio_pct"),
            "items_freight_over_price",
            (freight_pct > FREIGHT_FLAG_PCT).alias("flagged"),
            (freight_pct > FREIGHT_ADJUST_PCT).alias("adjust_price"),
        )
    )


def category_freight_margin(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare freight to revenue per category and flag the categories that need repricing.

    Freight above 25% of revenue is ``flagged`` for review, and above 30% sets ``adjust_price``.
    """
    margins = freight_margins(get_categorized_sales(open_tables(spark, source)))
    return get_or_create_warehouse(spark, warehouse).replace(
        "marts.category_freight_margin", margins
    )


def _build_shipments(raw: Tables) -> DataFrame:
    """Return sold items with nullable ``seller_place`` and ``customer_place`` coordinates."""
    centroid = struct(avg("lat").alias("lat"), avg("lng").alias("lng")).alias("place")
    centroids = materialize(
        get_valid_geolocations(raw).groupBy("zip_code_prefix").agg(centroid)
    )

    def geocode(role: str) -> DataFrame:
        key = f"{role}_id"
        addresses = max_value_per_key(raw[f"{role}s"], key, f"{role}_zip_code_prefix")
        geocoded = lookup_join(
            addresses.toDF(key, "zip_code_prefix"), centroids, "zip_code_prefix"
        )
        return geocoded.select(key, col("place").alias(f"{role}_place"))

    order_customers = max_value_per_key(
        filter_delivered_orders(raw), "order_id", "customer_id"
    )
    hot_customers = find_hot_keys(raw["orders"], "customer_id")
    orders = salted_join(
        order_customers, geocode("customer"), "customer_id", hot_customers, "left"
    )
    return with_seller(sold_items(raw, orders), raw, geocode("seller"))


def freight_by_distance(
    spark: SparkSession, source: Source, band_km: int = DISTANCE_BAND_KM
) -> DataFrame:
    """Aggregate freight costs by seller-to-customer distance band.

    Locations are zip code prefix centroids. If either location is unknown, ``from_km`` is null.
    """
    distance = haversine_km(col("seller_place"), col("customer_place"))
    return (
        _build_shipments(open_tables(spark, source))
        .groupBy((floor(distance / band_km) * band_km).cast("int").alias("from_km"))
        .agg(*sales_total_aggs())
        .select(
            "from_km",
            "items",
            ratio("freight", "items").alias("avg_freight"),
            ratio("revenue", "items").alias("avg_price"),
            percent("freight", "revenue").alias("freight_ratio_pct"),
        )
    )
