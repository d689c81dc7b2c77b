"""Small summaries per load that merge: distinct customers and price quantiles for any range of loads.

A summary holds a Theta sketch of the customers and a KLL sketch of the prices, some tens of kilobytes
whatever the load's size. Loads are never read again once they are summarized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.sources.tables import table_exists

LOG_CUSTOMERS = 14  # 2**14 kept hashes: a standard error of 0.8 %
PRICES_KEPT = 800  # KLL size: ranks within 0.4 % at 99 % confidence
QUANTILES = {"price_p10": 0.1, "price_p50": 0.5, "price_p90": 0.9}

SUMMARIES = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("customers", T.BinaryType()),
        T.StructField("prices", T.BinaryType()),
    ]
)


def summarize_loads(sales: DataFrame) -> DataFrame:
    """One summary per load of ``sales``; partial sketches combine before the shuffle."""
    price = F.when(~F.isnan("price"), F.col("price"))
    return sales.groupBy("load_id").agg(
        F.theta_sketch_agg("customer_id", LOG_CUSTOMERS).alias("customers"),
        F.kll_sketch_agg_double(price, PRICES_KEPT).alias("prices"),
    )


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; none if nothing is stored."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], SUMMARIES)
    return spark.read.schema(SUMMARIES).parquet(path).select(SUMMARIES.names)


def add_summaries(sales: DataFrame, loads: DataFrame, path: str) -> DataFrame:
    """Summarize the logged loads that have no stored summary yet, each in a folder of its own."""
    spark = sales.sparkSession
    missing = loads.select("load_id").join(read_summaries(spark, path), "load_id", "left_anti")
    numbers = [r[0] for r in missing.distinct().collect()]  # one small number per new load
    if numbers:
        fresh = summarize_loads(sales.where(F.col("load_id").isin(numbers)))
        writer = fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("load_id").parquet(path)
    return read_summaries(spark, path)


def profile_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct customers and price quantiles of each range (first_load_id, last_load_id), from summaries alone."""
    number = F.explode(F.sequence("first_load_id", "last_load_id")).alias("load_id")
    merged = (
        ranges.distinct()
        .select("first_load_id", "last_load_id", number)
        .join(summaries, "load_id", "left")
        .groupBy("first_load_id", "last_load_id")
        .agg(
            F.theta_union_agg("customers", LOG_CUSTOMERS).alias("customers"),
            F.kll_merge_agg_double("prices").alias("prices"),
        )
    )
    has_price = F.kll_sketch_get_n_double("prices") > 0
    quantiles = [F.when(has_price, F.kll_sketch_get_quantile_double("prices", F.lit(q))).alias(c) for c, q in QUANTILES.items()]
    customers = F.coalesce(F.theta_sketch_estimate("customers"), F.lit(0)).cast("long")
    return merged.select("first_load_id", "last_load_id", customers.alias("customers"), *quantiles)
