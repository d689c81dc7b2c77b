"""Ingest jobs: store CSV exports, and the scheduled daily landing in bronze."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.operators.quality import valid_sale
from salesflow.session import fresh_folder
from salesflow.sources import bronze as bronze_table
from salesflow.sources import csv_lines, history
from salesflow.sources.tables import overwrite_table, read_table


def csv_sales_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Parse store CSV export lines; write good rows and the quarantine; return the good rows.

    The lines are read under their declared schema. Both outputs are
    overwritten, so a rerun gives the same tables.
    """
    target = target or fresh_folder(spark, "bronze_csv_sales")
    quarantine = quarantine or f"{target.rstrip('/')}_quarantine"
    good, bad = csv_lines.parse_sale_lines(read_table(spark, data_dir, "sale_csv_lines"))
    overwrite_table(bad, quarantine, schemas.CSV_QUARANTINE)
    return overwrite_table(good, target, schemas.CSV_SALES)


def daily_ingest_job(
    spark: SparkSession,
    data_dir: str,
    load_id: int | None = None,
    warehouse: str | None = None,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Land one day's till rows, store CSV exports and hand-keyed entries in bronze.

    Each source becomes its own numbered load of bronze: the till rows of
    ``load_id`` (the latest load in the sales load log by default, with its
    logged operation), then the parsed CSV rows and the conformed manual
    entries as the two following loads; of these, only rows that no earlier run
    has landed. Every load is restart-safe and audited. Malformed CSV lines go to a quarantine table. Output: one
    report row per source with its load id, rows landed, rows that fail the
    cleaning rule (kept in bronze, flagged for silver) and rows quarantined.
    """
    warehouse = (warehouse or fresh_folder(spark, "warehouse")).rstrip("/")
    bronze = f"{warehouse}/bronze_sales"
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    sales = read_table(spark, data_dir, "phone_sales")
    loads = read_table(spark, data_dir, "sales_loads")
    k = history.latest_load(loads) if load_id is None else load_id
    entry = loads.where(F.col("load_id") == F.lit(k)).first()
    if entry is None:
        raise ValueError(f"load {k} is not in the sales load log")

    till = sales.where(F.col("load_id") == F.lit(k))
    bronze_table.append_load(
        spark, bronze, till, k, entry["operation"], int(entry["base_load_id"]), source_path=entry["source_path"]
    )
    good, bad = csv_lines.parse_sale_lines(read_table(spark, data_dir, "sale_csv_lines"))
    bad_table = overwrite_table(bad, f"{warehouse}/csv_quarantine", schemas.CSV_QUARANTINE)
    exported = bronze_table.not_landed(csv_lines.as_bronze_rows(good, k + 1, run_at), bronze, k + 1, "store_csv")
    bronze_table.append_load(
        spark, bronze, exported, k + 1, "append", source_path="sale_csv_lines", source="store_csv"
    )
    entries = read_table(spark, data_dir, "manual_entries")
    keyed = bronze_table.not_landed(
        bronze_table.conform_manual_entries(entries, k + 2), bronze, k + 2, "manual_entries"
    )
    bronze_table.append_load(
        spark, bronze, keyed, k + 2, "append", source_path="manual_entries", source="manual_entries"
    )

    landed = bronze_table.read_landed(spark, bronze).where(F.col("load_id").between(F.lit(k), F.lit(k + 2)))
    per_load = landed.withColumnRenamed(bronze_table.SOURCE, "source").groupBy("source", "load_id").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(~valid_sale()).alias("rows_failing_rules"),
    )
    sources = spark.createDataFrame(
        [("till", k), ("store_csv", k + 1), ("manual_entries", k + 2)], "source string, load_id bigint"
    )
    quarantined = bad_table.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return (
        sources.join(per_load, ["source", "load_id"], "left")
        .select(
            "source",
            "load_id",
            F.coalesce("rows_landed", F.lit(0)).cast("bigint").alias("rows_landed"),
            F.coalesce("rows_failing_rules", F.lit(0)).cast("bigint").alias("rows_failing_rules"),
            F.when(F.col("source") == "store_csv", F.lit(quarantined)).otherwise(F.lit(0)).cast("bigint").alias(
                "rows_quarantined"
            ),
        )
    )


def _daily_ingest_sql() -> str:
    good = csv_lines.CSV_SALES_INGEST_SQL
    rule = (
        "customer_id IS NOT NULL AND mobile_model IS NOT NULL AND {units} IS NOT NULL AND price IS NOT NULL "
        "AND {units} > 0 AND price > 0 AND NOT isnan(price)"
    )
    kept = (
        "regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r+$', '') NOT IN ('', "
        f"'{csv_lines.HEADER}')"
    )
    return f"""
WITH k AS (SELECT max(load_id) AS k FROM sales_loads),
     g AS ({good})
SELECT 'till' AS source, k.k AS load_id,
       CAST((SELECT count(*) FROM phone_sales WHERE load_id = k.k) AS BIGINT) AS rows_landed,
       CAST((SELECT count(*) FROM phone_sales WHERE load_id = k.k AND NOT ({rule.format(units='units_sold')}))
            AS BIGINT) AS rows_failing_rules,
       CAST(0 AS BIGINT) AS rows_quarantined
FROM k
UNION ALL
SELECT 'store_csv', k.k + 1,
       CAST((SELECT count(*) FROM g) AS BIGINT),
       CAST((SELECT count(*) FROM g WHERE NOT coalesce({rule.format(units='units')}, false)) AS BIGINT),
       CAST((SELECT count(*) FROM sale_csv_lines WHERE {kept}) - (SELECT count(*) FROM g) AS BIGINT)
FROM k
UNION ALL
SELECT 'manual_entries', k.k + 2, CAST((SELECT count(*) FROM manual_entries) AS BIGINT),
       CAST((SELECT count(*) FROM manual_entries) AS BIGINT), CAST(0 AS BIGINT)
FROM k
"""


# Reference SQL: the daily ingest report for the latest till load.
DAILY_INGEST_JOB_SQL = _daily_ingest_sql()
