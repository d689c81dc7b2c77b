"""Load history for a sales table stored as plain Parquet.

Each row carries the ``load_id`` of the load that wrote it, and an audit
table holds one row per load: ``(load_id, operation, base_load_id,
loaded_at, source_path)``. An overwrite or restore is its own base; an
append inherits the base of the load before it. The table as it stood after
load ``v`` (its snapshot) is the rows with ``load_id`` between
``base_load_id(v)`` and ``v``.

A managed history store lays the rows out in one folder per ``load_id``
and the audit table likewise, both written with dynamic partition
overwrite. Writing a load's rows first and its audit row last makes every
load restart-safe: a rerun replaces the same folders instead of adding rows
twice, and rows of a load whose audit row is missing are never part of any
snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesflow import schemas
from salesflow.sources.tables import conform, table_exists


def base_of(loads: DataFrame, version: int) -> int:
    """``base_load_id`` of a load; unknown loads are an error."""
    row = loads.where(F.col("load_id") == F.lit(version)).select("base_load_id").first()
    if row is None:
        raise ValueError(f"load {version} is not in the load history")
    return int(row["base_load_id"])


def latest_load(loads: DataFrame) -> int | None:
    """The greatest recorded ``load_id``, or None for an empty history."""
    value = loads.agg(F.max("load_id")).first()[0]
    return None if value is None else int(value)


def snapshot_as_of(rows: DataFrame, loads: DataFrame, version: int | None = None) -> DataFrame:
    """The table as it stood after load ``version`` (the latest by default).

    The bounds are literals, so on a store laid out by ``load_id`` the filter
    prunes whole folders at planning time.
    """
    if version is None:
        version = latest_load(loads)
        if version is None:
            raise ValueError("the load history is empty")
    base = base_of(loads, version)
    return rows.where(F.col("load_id").between(F.lit(base), F.lit(version)))


def load_history(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Per load: operation, rows written and the snapshot size after it.

    Rows are counted per ``load_id`` with partial aggregation; the running
    sum over loads sharing a base runs on the audit table, one row per load.
    """
    written = rows.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows_written"))
    since_base = Window.partitionBy("base_load_id").orderBy("load_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        loads.select("load_id", "operation", "base_load_id", "loaded_at")
        .join(written, "load_id", "left")
        .withColumn("rows_written", F.coalesce("rows_written", F.lit(0)).cast("bigint"))
        .withColumn("snapshot_rows", F.sum("rows_written").over(since_base).cast("bigint"))
    )


def snapshot_row_delta(rows: DataFrame, loads: DataFrame, old: int, new: int) -> DataFrame:
    """Row counts of two snapshots and their net difference, from one scan."""
    old_base, new_base = base_of(loads, old), base_of(loads, new)
    low, high = min(old_base, new_base), max(old, new)
    lid = F.col("load_id")
    counts = rows.where(lid.between(F.lit(low), F.lit(high))).agg(
        F.count_if(lid.between(F.lit(old_base), F.lit(old))).alias("old_rows"),
        F.count_if(lid.between(F.lit(new_base), F.lit(new))).alias("new_rows"),
    )
    return counts.select(
        F.lit(old).cast("bigint").alias("old_version"),
        F.lit(new).cast("bigint").alias("new_version"),
        "old_rows",
        "new_rows",
        (F.col("new_rows") - F.col("old_rows")).alias("row_delta"),
    )


# ---------------------------------------------------------------------------
# Managed history store


def rows_path(store: str) -> str:
    """Folder of a store's rows, one sub-folder per load."""
    return f"{store.rstrip('/')}/rows"


def audit_path(store: str) -> str:
    """Folder of a store's audit rows, one sub-folder per load."""
    return f"{store.rstrip('/')}/loads"


def read_rows(spark: SparkSession, store: str) -> DataFrame:
    """All stored rows of every load, in the sales column order."""
    if not table_exists(spark, rows_path(store)):
        return spark.createDataFrame([], schemas.SALES)
    return spark.read.schema(schemas.SALES).parquet(rows_path(store)).select(schemas.SALES_COLUMNS)


def read_loads(spark: SparkSession, store: str) -> DataFrame:
    """The audit table of the store (empty when nothing was loaded yet)."""
    if not table_exists(spark, audit_path(store)):
        return spark.createDataFrame([], schemas.SALES_LOADS)
    return spark.read.schema(schemas.SALES_LOADS).parquet(audit_path(store)).select(
        [f.name for f in schemas.SALES_LOADS.fields]
    )


def current(spark: SparkSession, store: str) -> DataFrame:
    """The latest snapshot of a store."""
    return snapshot_as_of(read_rows(spark, store), read_loads(spark, store))


def _write_partitions(df: DataFrame, path: str, by: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )


def record_loads(spark: SparkSession, store: str, audit_rows: DataFrame) -> None:
    """Write audit rows; a rerun for the same load ids replaces them."""
    _write_partitions(conform(audit_rows, schemas.SALES_LOADS), audit_path(store), "load_id")


def write_load(
    spark: SparkSession,
    store: str,
    rows: DataFrame,
    load_id: int,
    operation: str = "append",
    source_path: str = "",
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Write the rows of one load into a store and record it; restart-safe.

    ``rows`` are stamped with ``load_id``. The load's folder is replaced (so
    a rerun or a resume after a failure leaves each row once), and the
    audit row is written last. An ``overwrite`` or ``restore`` starts a new
    base; an ``append`` inherits the base of the load before it.
    Returns the latest snapshot after the load.
    """
    if operation not in ("append", "overwrite", "restore"):
        raise ValueError(f"unknown load operation {operation!r}")
    loads = read_loads(spark, store)
    earlier = loads.where(F.col("load_id") < F.lit(load_id))
    if operation == "append":
        previous = latest_load(earlier)
        base = load_id if previous is None else base_of(earlier, previous)
    else:
        base = load_id
    stamped = conform(rows.withColumn("load_id", F.lit(load_id).cast("bigint")), schemas.SALES)
    _write_partitions(stamped, rows_path(store), "load_id")
    audit = spark.createDataFrame(
        [(load_id, operation, base, loaded_at or dt.datetime.now(dt.timezone.utc), source_path)],
        schemas.SALES_LOADS,
    )
    record_loads(spark, store, audit)
    return current(spark, store)


def write_loads(spark: SparkSession, store: str, rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Write many already-stamped loads and their audit rows in one pass.

    For adopting an existing load-stamped table: rows keep their own
    ``load_id`` and ``loads`` supplies the matching audit rows.
    """
    _write_partitions(conform(rows, schemas.SALES), rows_path(store), "load_id")
    record_loads(spark, store, loads)
    return current(spark, store)


def restore_snapshot(spark: SparkSession, store: str, version: int) -> DataFrame:
    """Reload the snapshot of an earlier load as a new load; history is kept.

    The restore becomes load ``n`` = latest + 1 with operation ``restore``
    and base ``n``. The snapshot's folders are read and the new folder is
    written in one job: dynamic partition overwrite stages the new files and
    moves them in at commit, after every read. An unknown version is an
    error and writes nothing.
    """
    rows, loads = read_rows(spark, store), read_loads(spark, store)
    snap = snapshot_as_of(rows, loads, version)
    latest = latest_load(loads)
    new_id = 0 if latest is None else latest + 1
    return write_load(spark, store, snap, new_id, operation="restore", source_path=f"restore of load {version}")


# Reference SQL: the sales table as of the latest load.
SNAPSHOT_AS_OF_SQL = """
SELECT s.* FROM phone_sales s,
  (SELECT load_id AS v, base_load_id AS b FROM sales_loads
   WHERE load_id = (SELECT max(load_id) FROM sales_loads)) l
WHERE s.load_id BETWEEN l.b AND l.v
"""

# Reference SQL: per load, rows written and the snapshot size after it.
LOAD_HISTORY_REPORT_SQL = """
WITH w AS (SELECT load_id, count(*) AS n FROM phone_sales GROUP BY load_id),
     h AS (SELECT l.load_id, l.operation, l.base_load_id, l.loaded_at, CAST(coalesce(w.n, 0) AS BIGINT) AS rows_written
           FROM sales_loads l LEFT JOIN w ON l.load_id = w.load_id)
SELECT h.load_id, h.operation, h.base_load_id, h.loaded_at, h.rows_written,
       CAST((SELECT sum(x.rows_written) FROM h x
             WHERE x.load_id BETWEEN h.base_load_id AND h.load_id) AS BIGINT) AS snapshot_rows
FROM h
"""

# Reference SQL: row counts of the snapshots at load 0 and at the latest load.
SNAPSHOT_ROW_DELTA_SQL = """
WITH v AS (SELECT 0 AS old_v, (SELECT max(load_id) FROM sales_loads) AS new_v),
     c AS (
  SELECT v.old_v, v.new_v,
         (SELECT count(*) FROM phone_sales s, sales_loads l
           WHERE l.load_id = v.old_v AND s.load_id BETWEEN l.base_load_id AND l.load_id) AS old_rows,
         (SELECT count(*) FROM phone_sales s, sales_loads l
           WHERE l.load_id = v.new_v AND s.load_id BETWEEN l.base_load_id AND l.load_id) AS new_rows
  FROM v)
SELECT CAST(old_v AS BIGINT) AS old_version, CAST(new_v AS BIGINT) AS new_version,
       CAST(old_rows AS BIGINT) AS old_rows, CAST(new_rows AS BIGINT) AS new_rows,
       CAST(new_rows - old_rows AS BIGINT) AS row_delta
FROM c
"""


def first_load_holding(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """For each load number found in ``rows``: the first logged load whose snapshot holds its rows.

    Columns: load_id, appears_in, base_load_id. A load missing from the log shows up in
    the next logged one. Numbers that no snapshot holds are left out. There is one row per
    load, so the running search over them is small.
    """
    logged = loads.select("load_id", F.struct(F.col("load_id").alias("appears_in"), "base_load_id").alias("logged"))
    found = rows.select("load_id").distinct().withColumn("logged", F.lit(None).cast(logged.schema["logged"].dataType))
    numbers = found.union(logged).groupBy("load_id").agg(F.max("logged").alias("logged"))
    next_logged = F.last("logged", ignorenulls=True).over(Window.orderBy(F.col("load_id").desc()))
    held = numbers.select("load_id", next_logged.alias("logged")).select("load_id", "logged.*")
    return held.where(F.col("base_load_id") <= F.col("load_id"))


def load_change_feed(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Which sales each load inserted, updated or deleted.

    A sale's version in a snapshot is its greatest (ingested_at, load_id). Loads
    that share a base load build on each other, so within them a running maximum
    per sale finds the changes in one pass. A load that starts a new base is
    compared with the last versions under the base before it.
    """
    per_load = (
        rows.select("load_id", "sale_id", "ingested_at")
        .join(first_load_holding(rows, loads), "load_id")
        .groupBy("base_load_id", "sale_id", "appears_in")
        .agg(F.max(F.struct("ingested_at", "load_id")).alias("own"))
    )
    so_far = Window.partitionBy("base_load_id", "sale_id").orderBy("appears_in")
    stepped = per_load.withColumn("version", F.max("own").over(so_far)).withColumn("before", F.lag("version").over(so_far))

    # One row per overwrite of the table: the load that starts it and the one that ends it.
    openings = loads.groupBy("base_load_id").agg(F.min("load_id").alias("opening"))
    openings = openings.withColumn("next_opening", F.lead("opening").over(Window.orderBy("opening")))
    changed = stepped.where(F.col("before").isNull() | (F.col("version") != F.col("before"))).join(openings, "base_load_id")
    starts = F.col("appears_in") == F.col("opening")
    later = changed.where(~starts).select(
        F.col("appears_in").alias("load_id"),
        "sale_id",
        F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"),
        F.col("version.ingested_at").alias("ingested_at"),
    )

    replaced = (
        per_load.groupBy("base_load_id", "sale_id")
        .agg(F.max("own").alias("replaced"))
        .join(openings.where("next_opening IS NOT NULL"), "base_load_id")
        .select(F.col("next_opening").alias("load_id"), "sale_id", "replaced")
    )
    opening = changed.where(starts).select(F.col("appears_in").alias("load_id"), "sale_id", "version").join(
        replaced, ["load_id", "sale_id"], "full"
    )
    change = (
        F.when(F.col("version").isNull(), "delete")
        .when(F.col("replaced").isNull(), "insert")
        .when(F.col("version") != F.col("replaced"), "update")
    )
    opening = opening.select(
        "load_id", "sale_id", change.alias("change"), F.col("version.ingested_at").alias("ingested_at")
    )
    return later.unionByName(opening.where("change IS NOT NULL"))


# Reference SQL: the versions of each pair of neighbouring snapshots, compared.
LOAD_CHANGE_FEED_SQL = """
WITH l AS (SELECT load_id AS k, base_load_id AS b, lag(load_id) OVER (ORDER BY load_id) AS before FROM sales_loads),
     v AS (SELECT l.k, p.sale_id, max({'at': p.ingested_at, 'load': p.load_id}) AS version
           FROM l JOIN phone_sales p ON p.load_id BETWEEN l.b AND l.k GROUP BY l.k, p.sale_id),
     o AS (SELECT l.k, v.sale_id, v.version FROM v JOIN l ON v.k = l.before)
SELECT coalesce(v.k, o.k) AS load_id, coalesce(v.sale_id, o.sale_id) AS sale_id,
       CASE WHEN v.k IS NULL THEN 'delete' WHEN o.k IS NULL THEN 'insert' ELSE 'update' END AS change,
       v.version['at'] AS ingested_at
FROM v FULL JOIN o ON v.k = o.k AND v.sale_id = o.sale_id
WHERE v.version IS DISTINCT FROM o.version
"""
