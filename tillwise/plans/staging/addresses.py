"""Standardize customer and seller addresses and validate them against the geolocation table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tillwise.functions.addresses import (
    standard_city,
    standard_state,
    standard_zip_prefix,
)
from tillwise.operators.joins import lookup_join
from tillwise.operators.lineage import materialize, temporary_table
from tillwise.operators.rows import (
    COPIES,
    count_copies,
    deduplicate_by_key,
    top_by_measure,
    union_by_name,
)
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

ADDRESSES_TABLE = "staging.addresses"
SUSPECT_ADDRESSES_TABLE = "audit.doubtful_addresses"

_ADDRESS_STANDARDIZERS = {
    "zip_code_prefix": standard_zip_prefix,
    "city": standard_city,
    "state": standard_state,
}
_RAW_ADDRESS_COLUMNS = [f"raw_{field}" for field in _ADDRESS_STANDARDIZERS]


def _alias_raw_address_columns(column_prefix: str) -> list[Column]:
    return [
        col(f"{column_prefix}_{field}").alias(f"raw_{field}")
        for field in _ADDRESS_STANDARDIZERS
    ]


def _standardize_addresses(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            field: standardize(f"raw_{field}")
            for field, standardize in _ADDRESS_STANDARDIZERS.items()
        }
    )


def _build_zip_prefix_lookup(geolocation: DataFrame) -> DataFrame:
    """Return each zip prefix's most frequent city and state among its distinct points.

    The prefix, city and state are all standardized.
    """
    address_counts = materialize(
        _standardize_addresses(
            count_copies(
                geolocation.distinct(), *_alias_raw_address_columns("geolocation")
            )
        )
    )
    value_counts = (
        address_counts.filter(isnotnull("zip_code_prefix"))
        .unpivot(["zip_code_prefix", COPIES], ["city", "state"], "part", "value")
        .groupBy("zip_code_prefix", "part", "value")
        .agg(F.sum(COPIES).alias("votes"))
    )

    def get_most_frequent(field: str) -> Column:
        return top_by_measure("value", field)["value"].alias(f"reference_{field}")

    counts_by_field = {
        field: when(col("part") == field, col("votes")) for field in ("city", "state")
    }
    return (
        value_counts.withColumns(counts_by_field)
        .groupBy("zip_code_prefix")
        .agg(*map(get_most_frequent, counts_by_field))
    )


def _get_party_addresses(raw: Tables, party: str) -> DataFrame:
    return deduplicate_by_key(raw[f"{party}s"], f"{party}_id").select(
        lit(party).alias("party"),
        col(f"{party}_id").alias("party_id"),
        *_alias_raw_address_columns(party),
    )


def _address_status() -> Column:
    return (
        when(isnull("zip_code_prefix") | isnull("city") | isnull("state"), "incomplete")
        .when(isnull("reference_city") | isnull("reference_state"), "unverified")
        .when(col("state") != col("reference_state"), "state_differs")
        .when(col("city") != col("reference_city"), "city_differs")
        .otherwise("ok")
    )


def address_standardization(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage one standardized address per customer and seller, validated against its zip prefix.

    Differences in case, whitespace, accents and leading zeros split one location into several in
    regional reports. The reference is the most frequent city and state for the prefix. Addresses
    whose ``status`` is not ``ok`` are also written to ``audit.doubtful_addresses`` with their raw
    values.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    raw = open_tables(spark, source)
    zip_lookup = materialize(_build_zip_prefix_lookup(raw["geolocation"]))
    raw_addresses = union_by_name(
        _get_party_addresses(raw, party) for party in ("customer", "seller")
    )
    with temporary_table(_standardize_addresses(raw_addresses)) as addresses:
        validated = lookup_join(
            addresses, zip_lookup, "zip_code_prefix", "left"
        ).select(
            *addresses.columns,
            "reference_city",
            "reference_state",
            _address_status().alias("status"),
        )
        return warehouse.replace_all(
            {
                ADDRESSES_TABLE: lambda: validated.drop(*_RAW_ADDRESS_COLUMNS),
                SUSPECT_ADDRESSES_TABLE: lambda: validated.filter("status != 'ok'"),
            }
        )[ADDRESSES_TABLE]
