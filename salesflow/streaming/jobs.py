"""Structured Streaming jobs over append-only sales and CSV landing areas.

Every job reads a file source under a declared schema (a folder, or a glob
naming files), drains what is available with ``trigger(availableNow=True)``,
waits for the run to finish and surfaces failures as exceptions. Progress
lives in the checkpoint, so a rerun resumes after the last committed batch.

Exactly-once output comes from two sink patterns:

* the Parquet file sink, whose commit log lists the files of committed
  batches only (plain copies);
* ``foreachBatch`` writers that replace the folder of their batch id with
  dynamic partition overwrite, so a batch retried after a failure replaces
  its partial output instead of adding to it (split sinks), or that
  overwrite a complete aggregate (running totals).

A file source tracks files, not rows: the source must be append-only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow import schemas
from salesflow.operators.quality import valid_sale
from salesflow.operators.reports import product_revenue
from salesflow.sources.csv_lines import parse_sale_lines

BATCH = "batch_id"


def _source(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _drain(query) -> dict:
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure
    return {"status": query.status, "last_progress": query.lastProgress}


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batched(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a batch-partitioned sink, in ``schema``'s columns."""
    return spark.read.schema(schema).parquet(path).select([f.name for f in schema.fields])


def stream_table_copy(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    schema: T.StructType = schemas.SALES,
    max_files_per_trigger: int | None = None,
) -> dict:
    """Copy every source row to the sink in append mode; drain, wait and stop.

    Rerunning on the same checkpoint copies only files added since.
    """
    query = (
        _source(spark, source, schema, max_files_per_trigger)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    return _drain(query)


def stream_validated_ingest(
    spark: SparkSession,
    source: str,
    clean_sink: str,
    quarantine_sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> dict:
    """Stream raw sales, sending rows that pass the cleaning rule to one sink and the rest to another.

    Every row lands, unchanged, in exactly one of the two sinks.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_ok", valid_sale()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch(flagged.where("_ok").drop("_ok"), clean_sink, batch_id)
            _write_batch(flagged.where("NOT _ok").drop("_ok"), quarantine_sink, batch_id)
        finally:
            flagged.unpersist()

    query = (
        _source(spark, source, schemas.SALES, max_files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _drain(query)


def stream_csv_ingest(
    spark: SparkSession,
    source: str,
    good_sink: str,
    quarantine_sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> dict:
    """Parse CSV export lines as they land: typed rows to one sink, malformed lines to another.

    Parsing is per line, so the result does not depend on how lines are
    grouped into batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_sale_lines(batch)
        _write_batch(good, good_sink, batch_id)
        _write_batch(bad, quarantine_sink, batch_id)

    query = (
        _source(spark, source, schemas.SALE_CSV_LINES, max_files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _drain(query)


def stream_model_revenue(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> dict:
    """Keep revenue, units and transactions per model current as sales stream in.

    A stateful streaming aggregation keeps one row of running sums per model
    in the checkpointed state store; each batch's complete result replaces
    the target table.
    """
    totals = product_revenue(_source(spark, source, schemas.SALES, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _drain(query)
