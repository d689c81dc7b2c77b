"""The de-duplicated silver sales table, kept current by upserting loads.

One row per ``sale_id``: its latest version by (ingested_at, load_id). The
table is laid out in ranges of ``sale_id`` (``sale_id div bucket_width``).
Till transaction ids grow over time, so a daily load falls into the few
newest ranges plus the ranges of the older sales it corrects, and merging
rewrites only those; every range holds at most ``bucket_width`` sales, so a
rewrite is bounded however large the table grows.

A merge writes the touched ranges to a folder of its own under ``rows`` and
then appends to the log ``merges`` which ranges it holds. Readers take each
range from the last logged merge that has it. A merge that stops before its
log entry is therefore invisible, and merging the load again gives the table
that an undisturbed merge gives. One merge may run at a time. Superseded
folders stay; a merge with ``replace`` into a new path starts without them.

Sales without a ``sale_id`` (hand-keyed entries) have no versions: each row
stays, and merging a load again replaces the rows which that load brought.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow import schemas
from salesflow.operators.quality import latest_sale_versions
from salesflow.sources.tables import table_exists

BUCKET = "sale_bucket"
BUCKET_WIDTH = 1_000_000
NO_ID = -1
LOG_SCHEMA = f"version bigint, merge string, starts_table boolean, {BUCKET} bigint"


def _with_bucket(df: DataFrame, bucket_width: int) -> DataFrame:
    bucket = F.floor(F.col("sale_id") / F.lit(bucket_width)).cast("bigint")
    return df.withColumn(BUCKET, F.coalesce(bucket, F.lit(NO_ID)))


def _log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/merges")


def _in_ranges(stored: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows of the listed ranges.

    The list has one row per range and goes to all tasks. A shuffle would gather each range,
    and often several of them, in a single task.
    """
    return stored.join(F.broadcast(ranges), keys, "left_semi")


def _current(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows with their range, each range from the last merge that wrote it."""
    log = _log(spark, path)
    start = log.where("starts_table").agg(F.max("version")).first()[0]
    owners = log.where(F.col("version") >= start).groupBy(BUCKET).agg(F.max_by("merge", "version").alias("merge"))
    places = [T.StructField("merge", T.StringType()), T.StructField(BUCKET, T.LongType())]
    stored = T.StructType([*schemas.SALES.fields, *places])
    return _in_ranges(spark.read.schema(stored).parquet(f"{path}/rows"), owners, ["merge", BUCKET])


def read_silver_sales(spark: SparkSession, path: str) -> DataFrame:
    return _current(spark, path.rstrip("/")).select(schemas.SALES_COLUMNS)


def last_merge(spark: SparkSession, path: str) -> int:
    """Number of the last logged merge, 0 before the first."""
    return _log(spark, path).agg(F.max("version")).first()[0] if table_exists(spark, f"{path}/merges") else 0


def stored_versions(spark: SparkSession, path: str, sales: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """The table's rows of the sales whose ``sale_id`` is in ``sales``, looked up in their ranges."""
    wanted = _with_bucket(sales.select("sale_id").distinct(), bucket_width)
    return _current(spark, path).join(wanted, [BUCKET, "sale_id"], "left_semi").select(schemas.SALES_COLUMNS)


def _log_merge(spark: SparkSession, path: str, merge: str, ranges: DataFrame, starts_table: bool) -> None:
    last = last_merge(spark, path)
    # The row without a range records a merge that brought no rows at all.
    entries = ranges.unionByName(spark.createDataFrame([(None,)], f"{BUCKET} bigint")).select(
        F.lit(last + 1).cast("bigint").alias("version"),
        F.lit(merge).alias("merge"),
        F.lit(starts_table).alias("starts_table"),
        BUCKET,
    )
    entries.coalesce(1).write.mode("append").parquet(f"{path}/merges")  # one file, so it appears as a whole


def upsert_load(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    replace: bool = False,
    bucket_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Merge the rows of one load into the silver sales table by ``sale_id``.

    New sales are inserted; a stored sale is replaced when the incoming
    version is later. ``replace`` (an overwrite load) or a missing table
    starts the table afresh from the load. Returns the table after the
    merge.
    """
    path = path.rstrip("/")
    incoming = _with_bucket(rows.select(schemas.SALES_COLUMNS), bucket_width)
    starts_table = replace or not table_exists(spark, f"{path}/merges")
    if not starts_table:
        stored = _in_ranges(_current(spark, path), incoming.select(BUCKET).distinct(), [BUCKET])
        brought = incoming.where("sale_id IS NULL").select("load_id").distinct()
        kept = stored.where("sale_id IS NULL").join(brought, "load_id", "left_anti")
        incoming = incoming.unionByName(stored.where("sale_id IS NOT NULL").select(incoming.columns)).unionByName(
            kept.select(incoming.columns)
        )
    sales = latest_sale_versions(incoming.where("sale_id IS NOT NULL").select(schemas.SALES_COLUMNS))
    merged = sales.unionByName(incoming.where("sale_id IS NULL").select(schemas.SALES_COLUMNS))

    merge = f"m{uuid.uuid4().hex}"
    folder = f"{path}/rows/merge={merge}"
    _with_bucket(merged, bucket_width).write.partitionBy(BUCKET).parquet(folder)
    written = spark.read.schema(f"sale_id bigint, {BUCKET} bigint").parquet(folder).select(BUCKET).distinct()
    _log_merge(spark, path, merge, written, starts_table)
    return read_silver_sales(spark, path)
