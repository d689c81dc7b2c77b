"""Reading and writing tables stored as Parquet folders.

A table is a folder of Parquet files. Reads of known tables always apply the
declared schema (``salesflow.schemas``); writes are plain DataFrame writes
whose result is read back lazily, so a caller gets exactly what was stored.
"""

from __future__ import annotations

import heapq
import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow import schemas

GROUPS_PER_PARTITION = 64


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a named table of a data folder under its declared schema.

    Tables without a declared schema are read with the schema stored in
    their files.
    """
    schema = schema or schemas.BY_NAME.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def read_path(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet folder, under ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns, in its order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_schema(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename, cast and complete ``df`` to exactly ``schema``.

    Columns are renamed by ``renames`` (old name to new name), cast to the
    target types and put in the target order; target columns the input
    lacks are NULL. A column that is neither in the target nor renamed into
    it is an error rather than being dropped silently.
    """
    renames = renames or {}
    renamed = df.withColumnsRenamed(renames) if renames else df
    targets = {f.name for f in schema.fields}
    unknown = [c for c in renamed.columns if c not in targets]
    if unknown:
        raise ValueError(f"columns not in the target schema: {unknown}")
    return renamed.select(
        [
            (F.col(f.name) if f.name in renamed.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def append_records(
    spark: SparkSession,
    records: list[dict],
    path: str,
    schema: T.StructType,
    renames: dict[str, str] | None = None,
) -> DataFrame:
    """Turn literal records into rows of ``schema`` and append them to the table at ``path``."""
    if not records:
        raise ValueError("no records to append")
    return append_table(conform_schema(spark.createDataFrame(records), schema, renames), path, schema)


def limit_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` the first ``n`` in that total order.

    ``orderBy`` next to ``limit`` plans as a distributed top-n: each
    partition keeps its own first ``n`` before one small merge.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def overwrite_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back."""
    if schema is not None:
        df = conform(df, schema)
    df.write.mode("overwrite").parquet(path)
    return read_path(df.sparkSession, path, schema or df.schema)


def append_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Add the rows of ``df`` to the table at ``path``, keeping duplicates."""
    if schema is not None:
        df = conform(df, schema)
    df.write.mode("append").parquet(path)
    return read_path(df.sparkSession, path, schema or df.schema)


def create_table_if_absent(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` to ``path`` only when no table is stored there yet.

    Save mode ``ignore`` is the DataFrame form of ``CREATE TABLE IF NOT
    EXISTS ... AS SELECT``: an existing table is left exactly as it is.
    """
    if schema is not None:
        df = conform(df, schema)
    df.write.mode("ignore").parquet(path)
    return read_path(df.sparkSession, path, schema or df.schema)


def partition_key(column: str) -> str:
    """Name of the folder key that lays a copy out by ``column``."""
    return f"{column}__part"


def _encoded(column: str):
    # A folder name cannot tell an empty string from NULL, so every non-NULL
    # value gets a one-letter prefix; NULL stays NULL (its own folder).
    return F.concat(F.lit("v"), F.col(column).cast("string"))


def partitioned_write(
    df: DataFrame,
    path: str,
    by: str,
    max_records_per_file: int = 1_000_000,
) -> DataFrame:
    """Overwrite a copy of ``df`` laid out in one folder per value of ``by``.

    Folders are keyed by ``'v' || value`` (NULL gets its own folder), so
    values such as ``""``, ``" Female"`` or ``"MALE"`` each keep a folder of
    their own; the column itself stays in the data files and reads back
    exactly. Rows are rebalanced on the key: with adaptive execution a value
    holding a large share of the rows is split over several writer tasks
    instead of landing in one, and files are capped in size.
    """
    key = partition_key(by)
    (
        df.withColumn(key, _encoded(by))
        .hint("rebalance", key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(key)
        .parquet(path)
    )
    return read_partitioned(df.sparkSession, path, df.schema)


def _stored_copy(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # An empty copy has no file to take a schema from, so it is declared, the folder key included.
    keys = [T.StructField(partition_key(f.name), T.StringType()) for f in schema.fields]
    return spark.read.schema(T.StructType([*schema.fields, *keys])).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A copy written by ``partitioned_write``, with its original columns."""
    return _stored_copy(spark, path, schema).select(schema.names)


def read_partition(spark: SparkSession, path: str, schema: T.StructType, by: str, value) -> DataFrame:
    """Rows of one value of a partitioned copy, reading only that folder.

    The folder-key predicate is a partition filter, so only the matching
    folder is listed and scanned; NULL matches nothing.
    """
    stored = _stored_copy(spark, path, schema)
    if value is None:
        return read_partitioned(spark, path, schema).where(F.lit(False))
    wanted = F.lit(value).cast(schema[by].dataType)
    kept = stored.where((F.col(partition_key(by)) == F.concat(F.lit("v"), wanted.cast("string"))) & (F.col(by) == wanted))
    return kept.select(schema.names)


def coalesce_partitions(df: DataFrame, n: int = 2) -> DataFrame:
    """At most ``n`` partitions, merged without a shuffle; rows unchanged."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.coalesce(n)


def repartition_by_key(df: DataFrame, n: int, cols: list[str]) -> DataFrame:
    """Deal rows into ``n`` partitions of even size so that equal keys share one.

    A hash of the key puts it into one of many small groups. The groups are counted, and
    each, the largest first, goes to the partition with the fewest rows so far: a key
    with a large share of the rows then has few others beside it.
    Adds ``partition_id``, the partition holding the row.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    group, target = "_key_group", "_key_partition"
    grouped = df.withColumn(group, F.pmod(F.xxhash64(*cols), F.lit(GROUPS_PER_PARTITION * n)))
    filled = [(0, p) for p in range(n)]  # a heap of row counts and partitions
    places = []
    for row in grouped.groupBy(group).count().orderBy(F.desc("count"), group).collect():  # one row per group
        rows, p = filled[0]
        heapq.heapreplace(filled, (rows + row["count"], p))
        places.append((row[group], p))
    lookup = df.sparkSession.createDataFrame(places, f"{group} long, {target} int")
    placed = grouped.join(F.broadcast(lookup), group, "left").repartitionById(n, target)
    return placed.select(*df.columns, F.spark_partition_id().alias("partition_id"))


def compact_table(df: DataFrame, target: str, rows_per_file: int) -> DataFrame:
    """Copy a table made of many small files into few large ones.

    Rows are numbered in the order in which they are read, and every
    ``rows_per_file`` of them go to one file, so the copy has the least number
    of files that the cap allows. The source is never modified.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    part, nth = "_compact_part", "_compact_nth"
    placed = df.withColumn(part, F.spark_partition_id()).withColumn(
        nth, F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    )
    sizes = placed.groupBy(part).count().orderBy(part).collect()  # one row per read partition
    n_files = max(1, math.ceil(sum(r["count"] for r in sizes) / rows_per_file))
    offsets, before = [], 0
    for row in sizes:
        offsets.append((row[part], before))
        before += row["count"]
    starts = df.sparkSession.createDataFrame(offsets, f"{part} int, _compact_before long")
    file_number = F.floor((F.col("_compact_before") + F.col(nth)) / rows_per_file)
    merged = placed.join(F.broadcast(starts), part).repartition(n_files, file_number).select(df.columns)
    merged.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(target)
    return read_path(df.sparkSession, target, df.schema)


def data_file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per data file of a stored table, for checking a file layout."""
    return (
        spark.read.parquet(path)
        .select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
