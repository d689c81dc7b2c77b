"""Streaming jobs over the tables of a data folder.

The source of each job is the table's file in the data folder, named by a
glob so the file source accepts it; in production the same jobs point at
the landing folder the loads are appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow import schemas
from salesflow.session import fresh_folder
from salesflow.sources.tables import read_path
from salesflow.streaming import jobs, stateful


def table_glob(data_dir: str, name: str) -> str:
    """A glob that names exactly one table file of a data folder."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def stream_sales_copy(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Stream the sales table into a copy, drain and stop; return the copy."""
    workspace = (workspace or fresh_folder(spark, "stream_sales_copy")).rstrip("/")
    jobs.stream_table_copy(spark, table_glob(data_dir, "phone_sales"), f"{workspace}/sink", f"{workspace}/checkpoint")
    return read_path(spark, f"{workspace}/sink", schemas.SALES).select(schemas.SALES_COLUMNS)


def stream_clean_ingest(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Stream raw sales through validation; return the clean sink (the rest is quarantined)."""
    workspace = (workspace or fresh_folder(spark, "stream_clean_ingest")).rstrip("/")
    jobs.stream_validated_ingest(
        spark, table_glob(data_dir, "phone_sales"), f"{workspace}/clean", f"{workspace}/quarantine",
        f"{workspace}/checkpoint",
    )
    return jobs.read_batched(spark, f"{workspace}/clean", schemas.SALES)


def stream_model_revenue(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Running revenue, units and transactions per model from the sales stream."""
    workspace = (workspace or fresh_folder(spark, "stream_model_revenue")).rstrip("/")
    jobs.stream_model_revenue(
        spark, table_glob(data_dir, "phone_sales"), f"{workspace}/totals", f"{workspace}/checkpoint"
    )
    return read_path(spark, f"{workspace}/totals")


def stream_csv_ingest(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Parse CSV export lines as a stream; return the good rows (malformed lines are quarantined)."""
    workspace = (workspace or fresh_folder(spark, "stream_csv_ingest")).rstrip("/")
    jobs.stream_csv_ingest(
        spark, table_glob(data_dir, "sale_csv_lines"), f"{workspace}/good", f"{workspace}/quarantine",
        f"{workspace}/checkpoint",
    )
    return jobs.read_batched(spark, f"{workspace}/good", schemas.CSV_SALES)


def stream_store_daily_revenue(
    spark: SparkSession, data_dir: str, workspace: str | None = None, grace_days: int = 2
) -> DataFrame:
    """Daily revenue per store from the sales stream; rows after the grace period are kept aside."""
    workspace = (workspace or fresh_folder(spark, "stream_store_daily_revenue")).rstrip("/")
    stateful.stream_store_daily_revenue(
        spark, table_glob(data_dir, "phone_sales"), f"{workspace}/days", f"{workspace}/late", f"{workspace}/checkpoint",
        grace_days,
    )
    return stateful.read_daily_revenue(spark, f"{workspace}/days")


def stream_sale_changes(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """New sales and corrections from the sales stream, each once."""
    workspace = (workspace or fresh_folder(spark, "stream_sale_changes")).rstrip("/")
    stateful.stream_sale_changes(
        spark, table_glob(data_dir, "phone_sales"), f"{workspace}/changes", f"{workspace}/checkpoint"
    )
    return stateful.read_sale_changes(spark, f"{workspace}/changes")


def stream_prediction_labels(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Served predictions labelled by the sales stream: did the customer buy within 30 days?"""
    workspace = (workspace or fresh_folder(spark, "stream_prediction_labels")).rstrip("/")
    stateful.stream_prediction_labels(
        spark, table_glob(data_dir, "prediction_log"), table_glob(data_dir, "phone_sales"), f"{workspace}/labels",
        f"{workspace}/checkpoint",
    )
    return stateful.read_prediction_labels(spark, f"{workspace}/labels")
