"""Report jobs over the sales tables of a data folder.

Each job takes ``(spark, data_dir)`` plus its parameters and returns a lazy
DataFrame; only jobs that write a table run eagerly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators import conformance, reports
from salesflow.session import fresh_folder
from salesflow.sources.tables import overwrite_table, read_table

DEFAULT_LAYERS = {
    "bronze": ["phone_sales", "manual_entries", "sale_csv_lines"],
    "silver": ["shoppers"],
    "gold": ["prediction_log", "model_runs"],
}


def row_count(spark: SparkSession, data_dir: str, table: str = "phone_sales") -> DataFrame:
    """Count all rows of a table."""
    return reports.row_count(read_table(spark, data_dir, table))


def distinct_values(
    spark: SparkSession, data_dir: str, cols: tuple[str, ...] = ("customer_gender", "mobile_model")
) -> DataFrame:
    """Distinct value combinations of chosen sales columns."""
    return reports.distinct_values(read_table(spark, data_dir, "phone_sales"), list(cols))


def key_uniqueness(spark: SparkSession, data_dir: str, table: str = "phone_sales", key: str = "sale_id") -> DataFrame:
    """Whether ``key`` identifies the rows of ``table``."""
    return reports.key_uniqueness(read_table(spark, data_dir, table), key)


def null_counts(spark: SparkSession, data_dir: str, table: str = "phone_sales") -> DataFrame:
    """NULL count of every column of ``table`` in one row."""
    return reports.null_counts(read_table(spark, data_dir, table))


def describe_columns(
    spark: SparkSession, data_dir: str, cols: tuple[str, ...] = ("units_sold", "price")
) -> DataFrame:
    """Summary statistics of numeric sales columns."""
    return reports.describe_columns(read_table(spark, data_dir, "phone_sales"), list(cols))


def high_value_sales(
    spark: SparkSession, data_dir: str, key: str = "customer_gender", min_price: float = 50000
) -> DataFrame:
    """Revenue and count of sales priced above ``min_price`` per key."""
    return reports.high_value_sales(read_table(spark, data_dir, "phone_sales"), key, min_price)


def revenue_by_segment(spark: SparkSession, data_dir: str, key: str = "customer_gender") -> DataFrame:
    """Total revenue per key of the sales table."""
    return reports.revenue_by_segment(read_table(spark, data_dir, "phone_sales"), key)


def product_revenue(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite the gold product-revenue table and return it read back."""
    target = target or fresh_folder(spark, "gold_product_revenue")
    report = reports.product_revenue(read_table(spark, data_dir, "phone_sales"))
    return overwrite_table(report, target)


def layer_inventory(
    spark: SparkSession, data_dir: str, layers: dict[str, list[str]] | None = None
) -> DataFrame:
    """Row counts of the tables of each layer, in one report."""
    layers = layers or DEFAULT_LAYERS
    tables = {
        layer: {name: read_table(spark, data_dir, name) for name in names} for layer, names in layers.items()
    }
    return reports.layer_inventory(tables)


def shared_scan_reports(
    spark: SparkSession, data_dir: str, key: str = "customer_gender", target: str | None = None
) -> DataFrame:
    """Row count, price summary and revenue per key from one materialized read of the sales."""
    target = target or fresh_folder(spark, "sales_reports")
    return reports.shared_scan_reports(read_table(spark, data_dir, "phone_sales"), target, key)


def store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and transactions per store and region."""
    return reports.store_revenue(read_table(spark, data_dir, "phone_sales"), read_table(spark, data_dir, "stores"))


def canonical_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed model spelling mapped to its catalog entry (or flagged as unmatched)."""
    return conformance.canonical_models(
        read_table(spark, data_dir, "phone_sales"), read_table(spark, data_dir, "phone_models")
    )


def shopper_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper register entries with their purchase totals, and unregistered buyers."""
    return reports.shopper_spend(read_table(spark, data_dir, "phone_sales"), read_table(spark, data_dir, "shoppers"))
