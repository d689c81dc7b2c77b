"""Reports on what customers did before and after a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators import timeline
from salesflow.sources.tables import read_table


def last_sale_before_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged prediction with the customer's last sale before it."""
    sales, predictions = (read_table(spark, data_dir, t) for t in ("phone_sales", "prediction_log"))
    return timeline.last_sale_before(sales, predictions)


def purchases_after_prediction(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """How many predictions of each model version were followed by purchases within ``days``."""
    sales, predictions = (read_table(spark, data_dir, t) for t in ("phone_sales", "prediction_log"))
    return timeline.purchases_after(sales, predictions, days)


def rolling_customer_spend(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Each customer's sales and spend over the last ``days``, at every sale."""
    return timeline.rolling_spend(read_table(spark, data_dir, "phone_sales"), days)
