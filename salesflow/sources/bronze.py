"""The bronze sales table: raw sales rows as loaded, laid out by ``load_id``.

Bronze holds the thirteen raw columns unchanged. It is stored in one folder
per ``load_id`` so that one load can be replaced on its own: appending load
``k`` overwrites only folder ``k`` (dynamic partition overwrite), which makes
a rerun, or a resume after a failure part-way, leave every row exactly once.
An ``overwrite`` load replaces the whole table. Each completed load leaves
one audit row per source ``(load_id, operation, base_load_id, loaded_at,
source_path)``, written after the rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow import schemas
from salesflow.sources.tables import conform, table_exists


def audit_path_for(bronze: str) -> str:
    """Default location of a bronze table's load audit."""
    return f"{bronze.rstrip('/')}_loads"


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """Bronze under the declared raw schema, in the raw column order."""
    return spark.read.schema(schemas.SALES).parquet(bronze).select(schemas.SALES_COLUMNS)


def read_audit(spark: SparkSession, audit: str) -> DataFrame:
    if not table_exists(spark, audit):
        return spark.createDataFrame([], schemas.SALES_LOADS)
    return spark.read.schema(schemas.SALES_LOADS).parquet(audit).select(
        [f.name for f in schemas.SALES_LOADS.fields]
    )


# Folder key beside the load: the source that the rows of a load came from.
SOURCE = "landed_from"
TILL = "till"


def _by_load(df: DataFrame, source: str = TILL):
    """Writer that lays rows out by load and source, so that sources sharing a load number keep apart."""
    return df.withColumn(SOURCE, F.lit(source)).write.partitionBy("load_id", SOURCE)


def read_landed(spark: SparkSession, bronze: str) -> DataFrame:
    """The bronze table with the source of each row."""
    stored = T.StructType([*schemas.SALES.fields, T.StructField(SOURCE, T.StringType())])
    return spark.read.schema(stored).parquet(bronze).select(*schemas.SALES_COLUMNS, SOURCE)


def not_landed(rows: DataFrame, bronze: str, load_id: int, source: str) -> DataFrame:
    """The rows that no other load of the same source has brought into bronze yet.

    Rows are compared by everything but their load and arrival time; a row
    that the source holds twice is landed twice. Rows of ``load_id`` itself do
    not count, since landing it again replaces them.
    """
    spark = rows.sparkSession
    if not table_exists(spark, bronze):
        return rows
    compared = [c for c in schemas.SALES_COLUMNS if c not in ("load_id", "ingested_at")]
    there = read_landed(spark, bronze).where((F.col(SOURCE) == source) & (F.col("load_id") != F.lit(load_id)))
    counted = there.groupBy(compared).agg(F.count(F.lit(1)).alias("_there")).toDF(*[f"_{c}" for c in compared], "_there")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in compared])
    copy = F.row_number().over(Window.partitionBy(compared).orderBy("ingested_at"))
    numbered = rows.withColumn("_copy", copy)
    return numbered.join(counted, same, "left").where(F.col("_copy") > F.coalesce("_there", F.lit(0))).select(rows.columns)


def _gathered(raw: DataFrame) -> DataFrame:
    """Raw rows under the raw schema, those of one load together.

    A writer task then sorts a bounded share of few loads, not all loads of a whole input split. With
    adaptive execution a large load is split over several tasks and small ones share a task.
    """
    return conform(raw, schemas.SALES).hint("rebalance", "load_id")


def load_bronze(raw: DataFrame, bronze: str) -> DataFrame:
    """Replace bronze with every raw row, unchanged, under the raw schema."""
    _by_load(_gathered(raw)).mode("overwrite").option("partitionOverwriteMode", "static").parquet(bronze)
    return read_bronze(raw.sparkSession, bronze)


def create_bronze_if_absent(raw: DataFrame, bronze: str) -> DataFrame:
    """Create bronze from the raw rows only when no bronze table exists.

    Save mode ``ignore`` leaves an existing table untouched, whatever it
    holds.
    """
    _by_load(_gathered(raw)).mode("ignore").parquet(bronze)
    return read_bronze(raw.sparkSession, bronze)


def append_load(
    spark: SparkSession,
    bronze: str,
    rows: DataFrame,
    load_id: int,
    operation: str = "append",
    base_load_id: int | None = None,
    audit: str | None = None,
    source_path: str = "",
    loaded_at: dt.datetime | None = None,
    source: str = TILL,
) -> DataFrame:
    """Land the rows of one load in bronze and record it; restart-safe.

    ``append`` replaces only what ``source`` brought in under ``load_id``;
    ``overwrite`` replaces the whole table. ``base_load_id`` defaults to the load itself for an
    overwrite and to the base of the latest earlier audited load for an
    append. The audit row is written last, so a load without one did not
    complete. Returns bronze after the load.
    """
    if operation not in ("append", "overwrite"):
        raise ValueError(f"unknown load operation {operation!r}")
    audit = audit or audit_path_for(bronze)
    if base_load_id is None:
        if operation == "overwrite":
            base_load_id = load_id
        else:
            earlier = read_audit(spark, audit).where(F.col("load_id") < F.lit(load_id))
            prev = earlier.orderBy(F.col("load_id").desc()).select("base_load_id").first()
            base_load_id = load_id if prev is None else int(prev[0])
    stamped = conform(rows.withColumn("load_id", F.lit(load_id).cast("bigint")), schemas.SALES)
    replaced = "dynamic" if operation == "append" else "static"
    _by_load(stamped, source).mode("overwrite").option("partitionOverwriteMode", replaced).parquet(bronze)
    record = spark.createDataFrame(
        [(load_id, operation, base_load_id, loaded_at or dt.datetime.now(dt.timezone.utc), source_path)],
        schemas.SALES_LOADS,
    )
    _by_load(record, source).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(audit)
    return read_bronze(spark, bronze)


# Column mapping of hand-keyed entries onto the bronze schema.
MANUAL_TO_BRONZE = {
    "sale_id": None,
    "sold_at": "entered_at",
    "ingested_at": "entered_at",
    "store_id": "store_id",
    "customer_id": None,
    "customer_name": "shopper_name",
    "customer_gender": "gender",
    "mobile_model": "model",
    "units_sold": "quantity",
    "price": "price",
    "payment_method": None,
    "notes": None,
}


def conform_manual_entries(entries: DataFrame, load_id: int) -> DataFrame:
    """Rename and cast hand-keyed entries to the bronze schema.

    Bronze columns without a source are NULL, text is copied exactly and
    the whole-unit price becomes a double. A column the entry schema does
    not know is an error rather than being dropped silently.
    """
    known = {f.name for f in schemas.MANUAL_ENTRIES.fields}
    unknown = [c for c in entries.columns if c not in known]
    if unknown:
        raise ValueError(f"unknown columns in manual entries: {unknown}")
    cols = []
    for field in schemas.SALES.fields:
        if field.name == "load_id":
            expr = F.lit(load_id)
        else:
            source = MANUAL_TO_BRONZE[field.name]
            expr = F.lit(None) if source is None or source not in entries.columns else F.col(source)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return entries.select(cols)


def append_manual_entries(
    spark: SparkSession, bronze: str, entries: DataFrame, load_id: int, audit: str | None = None
) -> DataFrame:
    """Append conformed hand-keyed entries to bronze as load ``load_id``.

    Rows already in bronze are untouched. Returns the appended rows as
    stored.
    """
    rows = conform_manual_entries(entries, load_id)
    append_load(spark, bronze, rows, load_id, "append", audit=audit, source_path="manual_entries", source="manual_entries")
    landed = read_landed(spark, bronze).where((F.col("load_id") == F.lit(load_id)) & (F.col(SOURCE) == "manual_entries"))
    return landed.drop(SOURCE)


# Reference SQL: hand-keyed entries conformed to bronze as the load after the latest.
MANUAL_ENTRIES_APPEND_SQL = """
SELECT CAST(NULL AS BIGINT) AS sale_id, entered_at AS sold_at, entered_at AS ingested_at,
       CAST((SELECT max(load_id) + 1 FROM sales_loads) AS BIGINT) AS load_id, store_id,
       CAST(NULL AS BIGINT) AS customer_id, shopper_name AS customer_name, gender AS customer_gender,
       model AS mobile_model, quantity AS units_sold, CAST(price AS DOUBLE) AS price,
       CAST(NULL AS VARCHAR) AS payment_method, CAST(NULL AS VARCHAR) AS notes
FROM manual_entries
"""

# Reference SQL: the raw sales table, as bronze holds it after a load.
BRONZE_LOAD_SQL = "SELECT * FROM phone_sales"
