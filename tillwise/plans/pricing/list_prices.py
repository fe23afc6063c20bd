"""Price elasticity of demand from list prices, which also cover months with no sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, log, max_by, sqrt

from tillwise.functions.exact import ratio, round_float_noise
from tillwise.functions.parsing import truncate_to_month, number
from tillwise.operators.joins import null_safe_lookup_join
from tillwise.operators.lineage import materialize
from tillwise.operators.rows import count_copies
from tillwise.plans.sold_items import get_product_categories, sold_items, with_category
from tillwise.sources.tables import Source, Tables, open_tables


def _aggregate_listed_product_months(raw: Tables) -> DataFrame:
    """Return ``log_price`` and ``items`` sold per product and month with a valid list price."""
    price = number("list_price")
    list_prices = (
        raw["list_prices"]
        .filter(isnotnull("product_id") & (price > 0))
        .groupBy("product_id", truncate_to_month(col("valid_from")).alias("month"))
        .agg(log(max_by(price, "entry_id")).alias("log_price"))
    )
    month = truncate_to_month(col("purchased_at")).alias("month")
    monthly_sales = count_copies(sold_items(raw), "product_id", month, name="items")
    panel = list_prices.join(monthly_sales, ["product_id", "month"], "left").fillna(
        {"items": 0}
    )
    # Each product has at most one row per month, so there are no hot keys.
    return with_category(panel, get_product_categories(raw), hot_products={})


def list_price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate list price elasticity per category, including months with no sales.

    ``price_elasticity`` uses only months with sales, which biases it towards zero. This estimator
    compares the prices at which a product sold with those expected if its sales had followed the
    category's monthly demand. That controls for seasonality, growth and category price drift. It is
    the first Newton step of a Poisson regression with product and month fixed effects.
    """
    product_mean = avg("log_price").over(Window.partitionBy("product_id"))
    panel = _aggregate_listed_product_months(open_tables(spark, source))
    centered = materialize(
        panel.withColumn("log_price", col("log_price") - product_mean)
    )
    category_month_means = materialize(
        centered.groupBy("category", "month").agg(
            avg("items").alias("demand"), avg("log_price").alias("drift")
        )
    )
    residual = round_float_noise(col("log_price") - col("drift"))
    demand = col("demand")
    mean_residual = ratio(F.sum(demand * residual), F.sum(demand))
    units = F.sum("items")
    variance = (
        ratio(F.sum(demand * residual * residual), F.sum(demand))
        - mean_residual * mean_residual
    )
    fisher_information = round_float_noise(F.sum("information"))
    return (
        null_safe_lookup_join(centered, category_month_means, ["category", "month"])
        .groupBy("category", "product_id")
        .agg(
            units.alias("items"),
            (F.sum(col("items") * residual) - units * mean_residual).alias("score"),
            (units * variance).alias("information"),
        )
        .filter("items > 0")
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            F.sum("items").alias("items"),
            F.round(ratio(F.sum("score"), fisher_information), 4).alias("elasticity"),
            F.round(ratio(lit(1), sqrt(fisher_information)), 4).alias("standard_error"),
        )
    )
