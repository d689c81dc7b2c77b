"""Silver customer features kept current from the sales that changed.

Every feature comes from sums that can also be taken back: per customer and model, the number of
sales, units, spend and prices. A run finds the sales that new loads brought, takes their earlier
versions out of the sums and puts the new ones in. Earlier sales are read only in the ``sale_id``
ranges of the new ones (see ``upsert``); the distinct models are those with sales left.

A store holds the current sales (``sales``), the sums (``totals``), the feature table (``features``)
and a log of runs. Sums and features have two folders that take turns, and a run counts once it is
logged, so a stopped run leaves the table as it was. If it had already merged its sales,
the next run builds from the whole snapshot again. One run may go on at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.quality import LATEST_SALE_VERSIONS_SQL, latest_sale_versions
from salesflow.sources import upsert
from salesflow.sources.history import base_of, latest_load
from salesflow.sources.tables import overwrite_table, table_exists

MONEY = "decimal(28,2)"
SUMS = {"sales": "bigint", "units": "bigint", "with_units": "bigint", "spent": MONEY, "with_price": "bigint", "nan_prices": "bigint"}
_LOG = "run bigint, load_id bigint, base_load_id bigint, merges bigint"


def _parts(sales: DataFrame) -> DataFrame:
    """What each sale adds to the sums of its customer and model."""
    return sales.select(
        "customer_id",
        "mobile_model",
        F.lit(1).cast("bigint").alias("sales"),
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units"),
        F.col("units_sold").isNotNull().cast("bigint").alias("with_units"),
        F.coalesce(F.col("price").try_cast(MONEY), F.lit(0).cast(MONEY)).alias("spent"),
        F.col("price").isNotNull().cast("bigint").alias("with_price"),
        F.isnan("price").cast("bigint").alias("nan_prices"),
    )


def _added_up(parts: DataFrame) -> DataFrame:
    summed = parts.groupBy("customer_id", "mobile_model").agg(*[F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items()])
    return summed.where("sales > 0")


def features_from_totals(totals: DataFrame) -> DataFrame:
    """The five purchase features per customer from sums per customer and model."""
    customers = totals.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in SUMS], F.count("mobile_model").alias("models"))
    spent = F.when(F.col("nan_prices") > 0, F.lit(float("nan"))).when(F.col("with_price") > 0, F.col("spent").cast("double"))
    return customers.select(
        "customer_id",
        F.col("sales").alias("total_transactions"),
        F.when(F.col("with_units") > 0, F.col("units")).alias("total_quantity"),
        spent.alias("total_spent"),
        F.try_divide(spent, F.col("with_price")).alias("avg_price"),
        F.col("models").alias("unique_models_purchased"),
    )


def _last_run(spark: SparkSession, store: str) -> Row | None:
    if not table_exists(spark, f"{store}/log"):
        return None
    return spark.read.schema(_LOG).parquet(f"{store}/log").orderBy(F.col("run").desc()).first()


def _log_run(spark: SparkSession, store: str, *entry: int) -> None:
    spark.createDataFrame([entry], _LOG).coalesce(1).write.mode("append").parquet(f"{store}/log")


def refresh_features(
    spark: SparkSession, store: str, rows: DataFrame, loads: DataFrame, version: int | None = None
) -> DataFrame:
    """Bring the feature table in ``store`` to load ``version`` (the latest by default) and return it.

    ``rows`` and ``loads`` are the sales and their load log. Each sale counts once, in its latest
    version. Appended loads are applied as changes. After an overwrite or restore, or for a
    load before the one at which the table stands, it is built from that load's snapshot.
    A run for the load at which the table stands changes nothing.
    """
    store = store.rstrip("/")
    version = latest_load(loads) if version is None else version
    if version is None:
        raise ValueError("the load history is empty")
    base, last = base_of(loads, version), _last_run(spark, store)
    if last is not None and (last.load_id, last.base_load_id) == (version, base):
        return spark.read.parquet(f"{store}/features/{last.run % 2}")

    current_sales, run = f"{store}/sales", 1 if last is None else last.run + 1
    builds_on = (
        last is not None
        and last.base_load_id == base
        and last.load_id < version
        and last.merges == upsert.last_merge(spark, current_sales)
    )
    brought = rows.where(F.col("load_id").between(last.load_id + 1 if builds_on else base, version))
    known = brought.where("sale_id IS NOT NULL")
    unnumbered = _parts(brought.where("sale_id IS NULL"))  # hand-keyed rows, each a sale of its own
    if builds_on:
        before = upsert.stored_versions(spark, current_sales, known)
        taken_back = _parts(before).withColumns({c: -F.col(c) for c in SUMS})
        added = _parts(latest_sale_versions(known.unionByName(before)))
        parts = added.unionByName(taken_back).unionByName(spark.read.parquet(f"{store}/totals/{last.run % 2}"))
    else:
        parts = _parts(latest_sale_versions(known))
    totals = overwrite_table(_added_up(parts.unionByName(unnumbered)), f"{store}/totals/{run % 2}")
    features = overwrite_table(features_from_totals(totals), f"{store}/features/{run % 2}")
    upsert.upsert_load(spark, current_sales, brought, replace=not builds_on)
    _log_run(spark, store, run, version, base, upsert.last_merge(spark, current_sales))
    return features


def features_at_sql(version: str = "(SELECT max(load_id) FROM sales_loads)") -> str:
    """Reference SQL: features over the latest sale versions of one load's snapshot."""
    return f"""
WITH snapshot AS (SELECT s.* FROM phone_sales s, sales_loads l
                  WHERE l.load_id = {version} AND s.load_id BETWEEN l.base_load_id AND l.load_id),
s AS ({LATEST_SALE_VERSIONS_SQL.replace("phone_sales", "snapshot")}),
f AS (SELECT customer_id, count(*) AS total_transactions, CAST(sum(units_sold) AS BIGINT) AS total_quantity,
             CASE WHEN bool_or(isnan(price)) THEN CAST('nan' AS DOUBLE)
                  ELSE CAST(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(18, 2)) END) AS DOUBLE) END AS total_spent,
             count(price) AS priced, count(DISTINCT mobile_model) AS unique_models_purchased
      FROM s GROUP BY customer_id)
SELECT customer_id, total_transactions, total_quantity, total_spent,
       total_spent / nullif(priced, 0) AS avg_price, unique_models_purchased
FROM f
"""


# Reference SQL: features at the latest load.
INCREMENTAL_REFRESH_SQL = features_at_sql()
