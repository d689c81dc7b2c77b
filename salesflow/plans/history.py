"""Load-history jobs: time travel, history report and snapshot comparison.

The sales table of a data folder carries its own history: every row is
stamped with the load that wrote it, and ``sales_loads`` is the audit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators import features
from salesflow.sources import history
from salesflow.sources.tables import read_table


def _history(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "phone_sales"), read_table(spark, data_dir, "sales_loads")


def snapshot_as_of(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """The sales table as it stood after load ``version`` (latest by default)."""
    rows, loads = _history(spark, data_dir)
    return history.snapshot_as_of(rows, loads, version)


def load_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: operation, rows written and snapshot size."""
    rows, loads = _history(spark, data_dir)
    return history.load_history(rows, loads)


def snapshot_row_delta(spark: SparkSession, data_dir: str, old: int = 0, new: int | None = None) -> DataFrame:
    """Row counts of two snapshots (load 0 and the latest by default) and their difference."""
    rows, loads = _history(spark, data_dir)
    if new is None:
        new = history.latest_load(loads)
    return history.snapshot_row_delta(rows, loads, old, new)


def customer_features_as_of(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """The customer feature table as it would have been after load ``version``."""
    rows, loads = _history(spark, data_dir)
    return features.customer_features(history.snapshot_as_of(rows, loads, version))


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales inserted, updated and deleted by each load."""
    rows, loads = _history(spark, data_dir)
    return history.load_change_feed(rows, loads)


# Reference SQL: customer features over the latest snapshot.
CUSTOMER_FEATURES_AS_OF_SQL = """
WITH l AS (SELECT load_id AS v, base_load_id AS b FROM sales_loads
           WHERE load_id = (SELECT max(load_id) FROM sales_loads)),
     s AS (SELECT p.* FROM phone_sales p, l WHERE p.load_id BETWEEN l.b AND l.v)
SELECT customer_id,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(units_sold) AS BIGINT) AS total_quantity,
       sum(price) AS total_spent,
       avg(price) AS avg_price,
       CAST(count(DISTINCT mobile_model) AS BIGINT) AS unique_models_purchased
FROM s GROUP BY customer_id
"""
