"""Streams that remember: daily revenue while days are open, the last version of each sale, and
predictions that wait for purchases.

All expect files to land in the order in which their rows were ingested; rows ingested at one
moment land together. What they remember is kept with the checkpoint and dropped in time, so it is
bounded by the grace period, or the memory, and not by the age of the stream.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow import schemas
from salesflow.functions.expressions import utc_wall_clock
from salesflow.operators.timeline import DAY, label_by_purchases
from salesflow.sources.tables import table_exists
from salesflow.streaming.jobs import BATCH, _drain, _source, _write_batch, read_batched

DAILY_REVENUE = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("transactions", T.LongType()),
    ]
)


def _to_batches(stream: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> None:
    """Write each batch to a folder of its own, which a repeated batch replaces."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, batch_id: _write_batch(batch, sink, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)


def _closing_time(sales: DataFrame, grace_days: int) -> Column:
    """When the UTC day of a sale closes: ``grace_days`` after its end."""
    hours = 24 * (1 + grace_days)
    closes = F.date_trunc("day", utc_wall_clock(sales, "sold_at")) + F.expr(f"INTERVAL {hours} HOURS")
    zone = sales.sparkSession.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), closes).cast("timestamp")


def stream_store_daily_revenue(
    spark: SparkSession,
    source: str,
    sink: str,
    late_sink: str,
    checkpoint: str,
    grace_days: int = 2,
    max_files_per_trigger: int | None = None,
) -> None:
    """Revenue and transactions per store and UTC day, kept up to date while a day is open.

    A row that is ingested once its day is closed, or has no sale time, goes unchanged to
    ``late_sink``. Whether it does depends on the row alone, not on batches. A day closes at most
    ``grace_days`` and a day after its sales are ingested, so by that delay of the watermark
    no row in time is lost, and closed days are forgotten.
    """
    sales = _source(spark, source, schemas.SALES, max_files_per_trigger)
    closes = _closing_time(sales, grace_days)
    in_time = F.coalesce(F.col("ingested_at") < closes, F.lit(False))
    open_days = (
        sales.where(in_time)
        .select("store_id", closes.alias("closes_at"), F.to_date(utc_wall_clock(sales, "sold_at")).alias("day"), "price")
        .withWatermark("closes_at", f"{1 + grace_days} days")
        .groupBy("closes_at", "store_id", "day")
        .agg(
            F.coalesce(F.sum(F.col("price").try_cast("decimal(18,2)")).cast("double"), F.lit(0.0)).alias("revenue"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )
    _to_batches(open_days.drop("closes_at"), sink, f"{checkpoint}/days", "update")
    _to_batches(sales.where(~in_time), late_sink, f"{checkpoint}/late")


def read_daily_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """The latest figures of each store and day; every batch holds those that it changed."""
    if not table_exists(spark, sink):
        return spark.createDataFrame([], DAILY_REVENUE)
    stored = spark.read.schema(T.StructType([*DAILY_REVENUE.fields, T.StructField(BATCH, T.LongType())])).parquet(sink)
    latest = stored.groupBy("store_id", "day").agg(F.max(F.struct(BATCH, "revenue", "transactions")).alias("latest"))
    return latest.select("store_id", "day", "latest.revenue", "latest.transactions")


SALE_CHANGES = T.StructType(
    [*schemas.SALES.fields, T.StructField("change", T.StringType()), T.StructField("previous_price", T.DoubleType())]
)
_REMEMBERED = "sale_id long, ingested_at timestamp, load_id long, price double, as_of long"


def _remembered_before(spark: SparkSession, memory: str, batch_id: int, schema: str = _REMEMBERED) -> DataFrame:
    """The rows that the batch before ``batch_id`` left."""
    slot = f"{memory}/{(batch_id + 1) % 2}"
    if batch_id == 0 or not table_exists(spark, slot):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(slot).where(F.col("as_of") == batch_id - 1)


def _remember(rows: DataFrame, memory: str, batch_id: int) -> None:
    kept = rows.withColumn("as_of", F.lit(batch_id).cast("long"))
    kept.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{memory}/{batch_id % 2}")


def stream_sale_changes(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    memory_days: int = 30,
    max_files_per_trigger: int | None = None,
) -> None:
    """Every new sale and every correction, each given out once, with the price that a correction replaces.

    A sale is remembered for ``memory_days`` after its last version; one that comes later
    is new again. Re-sent copies of a version land together with it and give nothing.

    The last versions are a narrow table beside the checkpoint, joined and rewritten by each
    batch in generated code. Two folders take turns, so a batch that is repeated finds what the batch before it
    left. As each batch rewrites the memory, batches of an hour or more suit large chains.
    """
    memory = f"{checkpoint.rstrip('/')}_memory"
    days = memory_days * 86_400_000_000
    rest = [c for c in schemas.SALES_COLUMNS if c not in ("sale_id", "ingested_at", "load_id")]

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        versions = batch.groupBy("sale_id", "ingested_at", "load_id").agg(F.max(F.struct(*rest)).alias("row"))
        fresh = versions.withColumn("price", F.col("row.price"))
        known = _remembered_before(session, memory, batch_id).drop("as_of")
        in_order = Window.partitionBy("sale_id").orderBy("ingested_at", "load_id")
        before, at = F.lag("ingested_at").over(in_order), F.unix_micros("ingested_at")
        steps = fresh.unionByName(known, allowMissingColumns=True).select(
            "*",
            F.coalesce(at - F.unix_micros(before) <= days, F.lit(False)).alias("corrects"),
            F.lag("price").over(in_order).alias("price_before"),
            F.lead("load_id").over(in_order).isNull().alias("is_last"),
        )
        steps = steps.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            values = [F.col(f"row.{c}").alias(c) if c in rest else F.col(c) for c in schemas.SALES_COLUMNS]
            changes = steps.where("row IS NOT NULL").select(
                *values,
                F.when(F.col("corrects"), "correction").otherwise("new").alias("change"),
                F.when(F.col("corrects"), F.col("price_before")).alias("previous_price"),
            )
            _write_batch(changes, sink, batch_id)
            newest = steps.agg(F.max(at)).first()[0] or 0
            last = steps.where(F.col("is_last") & (at >= newest - days)).select("sale_id", "ingested_at", "load_id", "price")
            _remember(last, memory, batch_id)
        finally:
            steps.unpersist()

    query = (
        _source(spark, source, schemas.SALES, max_files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)


def read_sale_changes(spark: SparkSession, sink: str) -> DataFrame:
    """All changes given out so far."""
    return read_batched(spark, sink, SALE_CHANGES) if table_exists(spark, sink) else spark.createDataFrame([], SALE_CHANGES)


PREDICTION_LABELS = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("shopper_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("purchased", T.IntegerType()),
        T.StructField("first_purchase_at", T.TimestampType()),
    ]
)
_WAITING = (
    "customer_id long, at long, ingested long, logged struct<prediction_id: long, model_version: string, score: double>, "
    "labelled boolean, as_of long"
)


def stream_prediction_labels(
    spark: SparkSession,
    predictions: str,
    sales: str,
    sink: str,
    checkpoint: str,
    days: int = 30,
    wait_days: int = 60,
    max_files_per_trigger: int | None = None,
) -> None:
    """Whether customers bought within ``days`` of being scored, from the streams of predictions and sales.

    A prediction is labelled once, when sales ingested more than ``wait_days`` after it have come. Sales that
    were ingested later than that don't count, so its label is final and the same for any batches.

    Either stream may run ahead. Waiting predictions, and sales later than the oldest prediction that is
    waiting or may still come, are kept beside the checkpoint, in two folders that take turns. Predictions must
    land in the order of ``scored_at``. The last ones are remembered after their label, as copies may follow them.
    """
    memory, wait = f"{checkpoint.rstrip('/')}_memory", wait_days * DAY
    scored = _source(spark, predictions, schemas.PREDICTION_LOG, max_files_per_trigger).select(
        F.col("shopper_id").alias("customer_id"),
        F.unix_micros("scored_at").alias("at"),
        F.lit(None).cast("long").alias("ingested"),
        F.struct("prediction_id", "model_version", "score").alias("logged"),
    )
    # Other rows than purchases only tell how far the sales have come; they lose their time of sale.
    sold = _source(spark, sales, schemas.SALES, max_files_per_trigger).select(
        "customer_id",
        F.when(F.col("customer_id").isNotNull() & (F.col("units_sold") > 0), F.unix_micros("sold_at")).alias("at"),
        F.unix_micros("ingested_at").alias("ingested"),
        F.lit(None).cast(scored.schema["logged"].dataType).alias("logged"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        held = _remembered_before(session, memory, batch_id, _WAITING).drop("as_of")
        rows = batch.withColumn("labelled", F.lit(False)).unionByName(held).persist(StorageLevel.MEMORY_AND_DISK)
        asked = rows.where("logged IS NOT NULL").groupBy("logged.prediction_id").agg(
            F.max(F.struct("customer_id", "at", "logged")).alias("row"), F.max("labelled").alias("labelled")
        ).select("row.*", "labelled").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bought = rows.where("logged IS NULL AND at IS NOT NULL").groupBy("customer_id", "at").agg(F.min("ingested").alias("ingested"))
            sales_until = rows.agg(F.max("ingested")).first()[0]
            due = F.coalesce(F.col("at") + wait < F.lit(sales_until).cast("long"), F.lit(False))

            ready = asked.where(due & ~F.col("labelled")).select("customer_id", "at", "logged.*")
            labels = label_by_purchases(ready, bought, days, wait_days).select(
                "prediction_id", F.col("customer_id").alias("shopper_id"), "model_version", "score",
                F.col("first_purchase").isNotNull().cast("int").alias("purchased"),
                F.timestamp_micros("first_purchase").alias("first_purchase_at"),
            )
            _write_batch(labels, sink, batch_id)

            newest, oldest = asked.agg(F.max("at"), F.min(F.when(~due, F.col("at")))).first()
            needed_after = newest if oldest is None else oldest
            if needed_after is not None:
                bought = bought.where(F.col("at") > needed_after)
            kept = asked.where(~due | (F.col("at") == F.lit(newest).cast("long"))).withColumn("labelled", due)
            clock = session.createDataFrame([(sales_until,)], "ingested long")
            _remember(kept.unionByName(bought, True).unionByName(clock, True), memory, batch_id)
        finally:
            asked.unpersist()
            rows.unpersist()

    query = (
        scored.unionByName(sold)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)


def read_prediction_labels(spark: SparkSession, sink: str) -> DataFrame:
    """All labels given out so far."""
    if not table_exists(spark, sink):
        return spark.createDataFrame([], PREDICTION_LABELS)
    return read_batched(spark, sink, PREDICTION_LABELS)


# Reference SQL: revenue per store and day, without rows ingested two days or more after the day's end.
STORE_DAILY_REVENUE_SQL = """
SELECT store_id, CAST(sold_at AS DATE) AS day,
       CAST(coalesce(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(18, 2)) END), 0) AS DOUBLE) AS revenue,
       count(*) AS transactions
FROM phone_sales WHERE ingested_at < date_trunc('day', sold_at) + INTERVAL 72 HOURS GROUP BY ALL
"""

# Reference SQL: the versions of each sale, each with the one before it if that is at most 30 days older.
SALE_CHANGES_SQL = """
WITH v AS (SELECT * FROM phone_sales QUALIFY row_number() OVER (
             PARTITION BY sale_id, ingested_at, load_id
             ORDER BY sold_at DESC NULLS LAST, store_id DESC NULLS LAST, customer_id DESC NULLS LAST,
                      customer_name DESC NULLS LAST, customer_gender DESC NULLS LAST, mobile_model DESC NULLS LAST,
                      units_sold DESC NULLS LAST, price DESC NULLS LAST, payment_method DESC NULLS LAST,
                      notes DESC NULLS LAST) = 1),
     b AS (SELECT *, coalesce(ingested_at - lag(ingested_at) OVER w <= INTERVAL 720 HOURS, false) AS known,
                  lag(price) OVER w AS before
           FROM v WINDOW w AS (PARTITION BY sale_id ORDER BY ingested_at, load_id))
SELECT * EXCLUDE (known, before), CASE WHEN known THEN 'correction' ELSE 'new' END AS change,
       CASE WHEN known THEN before END AS previous_price
FROM b
"""

# Reference SQL: predictions at least 60 days older than the last sale, with the first purchase within 30 days.
PREDICTION_LABELS_SQL = """
SELECT p.prediction_id, p.shopper_id, p.model_version, p.score,
       CAST(count(s.sold_at) > 0 AS INTEGER) AS purchased, min(s.sold_at) AS first_purchase_at
FROM (SELECT DISTINCT * FROM prediction_log) p
LEFT JOIN phone_sales s ON s.customer_id = p.shopper_id AND s.units_sold > 0 AND s.sold_at > p.scored_at
  AND s.sold_at <= p.scored_at + INTERVAL 720 HOURS AND s.ingested_at <= p.scored_at + INTERVAL 1440 HOURS
WHERE p.scored_at + INTERVAL 1440 HOURS < (SELECT max(ingested_at) FROM phone_sales)
GROUP BY ALL
"""
