"""Silver-layer jobs: customer features and their checks, and sales cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow import schemas
from salesflow.operators import features, names, quality, subtotals, summaries, unified
from salesflow.session import fresh_folder
from salesflow.sources import csv_lines
from salesflow.sources.tables import overwrite_table, read_table


def customer_features(
    spark: SparkSession, data_dir: str, key: str = "customer_id", target: str | None = None
) -> DataFrame:
    """Build the silver customer feature table, overwrite it and return it read back.

    The refresh fails when a key repeats in the written table.
    """
    target = target or fresh_folder(spark, "silver_customer_features")
    built = features.customer_features(read_table(spark, data_dir, "phone_sales"), key)
    written = overwrite_table(built, target)
    quality.enforce_unique_keys(written, key)
    return written


def gender_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase features per customer gender as typed."""
    return features.gender_features(read_table(spark, data_dir, "phone_sales"))


def approx_customer_features(spark: SparkSession, data_dir: str, log_buckets: int = 14) -> DataFrame:
    """Customer features with an estimated distinct-model count."""
    return features.approx_customer_features(read_table(spark, data_dir, "phone_sales"), log_buckets=log_buckets)


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the silver customer features and check the table as written; repeated keys are an error."""
    return quality.enforce_unique_keys(customer_features(spark, data_dir))


def clean_sales(
    spark: SparkSession,
    data_dir: str,
    required: tuple[str, ...] = quality.DEFAULT_REQUIRED,
    dedupe: bool = False,
) -> DataFrame:
    """Sales rows passing the cleaning rule."""
    return quality.clean_sales(read_table(spark, data_dir, "phone_sales"), required, dedupe)


def latest_sale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sale_id, its most recently ingested version."""
    return quality.latest_sale_versions(read_table(spark, data_dir, "phone_sales"))


def unified_sales(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the silver sales table, every sale of all three sources once; malformed export lines go to a quarantine."""
    target = target or fresh_folder(spark, "silver_sales")
    good, bad = csv_lines.parse_sale_lines(read_table(spark, data_dir, "sale_csv_lines"))
    overwrite_table(bad, f"{target.rstrip('/')}_quarantine", schemas.CSV_QUARANTINE)
    till, entries, catalog = (read_table(spark, data_dir, t) for t in ("phone_sales", "manual_entries", "phone_models"))
    return overwrite_table(unified.unified_sales(till, good, entries, catalog), target)


def monthly_brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales report per phone brand over the silver sales table."""
    return unified.monthly_brand_sales(unified_sales(spark, data_dir), read_table(spark, data_dir, "phone_models"))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and customers by region, brand and month of the silver sales table, with all subtotals."""
    stores, catalog = read_table(spark, data_dir, "stores"), read_table(spark, data_dir, "phone_models")
    return subtotals.sales_subtotals(unified_sales(spark, data_dir), stores, catalog)


def load_range_profile(
    spark: SparkSession, data_dir: str, ranges: DataFrame | None = None, stored: str | None = None
) -> DataFrame:
    """Distinct customers and price quantiles per range of loads, from one stored summary per load.

    Ranges are those of ``ranges`` (first_load_id, last_load_id), by default each load's snapshot.
    Loads that the folder ``stored`` has no summary of are summarized first.
    """
    sales, loads = read_table(spark, data_dir, "phone_sales"), read_table(spark, data_dir, "sales_loads")
    held = summaries.add_summaries(sales, loads, stored or fresh_folder(spark, "load_summaries"))
    if ranges is None:
        ranges = loads.selectExpr("base_load_id AS first_load_id", "load_id AS last_load_id")
    return summaries.profile_ranges(held, ranges)


def match_shopper_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-keyed entries linked to the registered shopper whose name was typed."""
    return names.match_shopper_names(read_table(spark, data_dir, "manual_entries"), read_table(spark, data_dir, "shoppers"))
