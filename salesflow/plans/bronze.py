"""Bronze-layer and table-layout jobs over a data folder.

Each job takes ``(spark, data_dir)`` and optional target locations; when a
target is not given, a fresh folder under the session's shared checkpoint
folder is used, so concurrent runs never share output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.operators import features
from salesflow.operators.quality import enforce_unique_keys
from salesflow.session import fresh_folder
from salesflow.sources import bronze as bronze_table
from salesflow.sources import history, tables
from salesflow.sources.tables import read_table

BRONZE_NAME = "bronze_sales"
SILVER_NAME = "silver_customer_features"


def bronze_load(spark: SparkSession, data_dir: str, bronze: str | None = None) -> DataFrame:
    """Replace bronze with the raw sales under the declared raw schema."""
    bronze = bronze or fresh_folder(spark, BRONZE_NAME)
    return bronze_table.load_bronze(read_table(spark, data_dir, "phone_sales"), bronze)


def bronze_create_if_absent(spark: SparkSession, data_dir: str, bronze: str | None = None) -> DataFrame:
    """Create bronze from the raw sales only when it does not exist yet."""
    bronze = bronze or fresh_folder(spark, BRONZE_NAME)
    return bronze_table.create_bronze_if_absent(read_table(spark, data_dir, "phone_sales"), bronze)


def manual_entries_append(
    spark: SparkSession, data_dir: str, load_id: int | None = None, bronze: str | None = None
) -> DataFrame:
    """Conform hand-keyed entries and append them to bronze as one load.

    The load number defaults to the one after the latest in the sales load
    log. Returns the appended rows as stored.
    """
    bronze = bronze or fresh_folder(spark, BRONZE_NAME)
    if load_id is None:
        latest = history.latest_load(read_table(spark, data_dir, "sales_loads"))
        load_id = 0 if latest is None else latest + 1
    entries = read_table(spark, data_dir, "manual_entries")
    return bronze_table.append_manual_entries(spark, bronze, entries, load_id)


def layer_refresh(
    spark: SparkSession, data_dir: str, layer: str = "bronze", warehouse: str | None = None
) -> DataFrame:
    """Refresh one layer chosen by name and report what was written.

    ``bronze`` reloads bronze from the raw sales; ``silver`` rebuilds the
    customer features from the current bronze, which must exist. Any other
    layer is an error and writes nothing. Output: one row (layer,
    table_name, row_count).
    """
    if layer not in ("bronze", "silver"):
        raise ValueError(f"unknown layer {layer!r}; expected 'bronze' or 'silver'")
    warehouse = (warehouse or fresh_folder(spark, "warehouse")).rstrip("/")
    bronze_path = f"{warehouse}/{BRONZE_NAME}"
    if layer == "bronze":
        written = bronze_table.load_bronze(read_table(spark, data_dir, "phone_sales"), bronze_path)
        name = BRONZE_NAME
    else:
        if not tables.table_exists(spark, bronze_path):
            raise ValueError("bronze does not exist yet; refresh the bronze layer first")
        built = features.customer_features(bronze_table.read_bronze(spark, bronze_path))
        written = tables.overwrite_table(built, f"{warehouse}/{SILVER_NAME}")
        enforce_unique_keys(written)
        name = SILVER_NAME
    return written.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
    )


def partitioned_sales_copy(
    spark: SparkSession, data_dir: str, column: str = "customer_gender", target: str | None = None
) -> DataFrame:
    """Overwrite a copy of the sales laid out by one column and read it back."""
    target = target or fresh_folder(spark, f"sales_by_{column}")
    return tables.partitioned_write(read_table(spark, data_dir, "phone_sales"), target, column)


def partition_pruned_read(
    spark: SparkSession,
    data_dir: str,
    value: str | None = "Male",
    column: str = "customer_gender",
    copy: str | None = None,
) -> DataFrame:
    """Rows of one value of the partitioned sales copy, reading only its folder.

    Without ``copy``, the partitioned copy is made first by
    ``partitioned_sales_copy``.
    """
    if copy is None:
        copy = fresh_folder(spark, f"sales_by_{column}")
        tables.partitioned_write(read_table(spark, data_dir, "phone_sales"), copy, column)
    return tables.read_partition(spark, copy, schemas.SALES, column, value)


def coalesce_partitions(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The sales rows in at most ``n`` partitions, ready to write few files."""
    return tables.coalesce_partitions(read_table(spark, data_dir, "phone_sales"), n)


def repartition_by_key(
    spark: SparkSession, data_dir: str, n: int = 16, cols: tuple[str, ...] = ("customer_id",)
) -> DataFrame:
    """The sales rows in ``n`` partitions of even size, those of equal keys together."""
    return tables.repartition_by_key(read_table(spark, data_dir, "phone_sales"), n, list(cols))


def compact_sales_files(
    spark: SparkSession,
    data_dir: str,
    rows_per_file: int = 250_000,
    source: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Copy a sales table of many small files into a new table of few large ones."""
    target = target or fresh_folder(spark, "sales_compacted")
    df = tables.read_path(spark, source, schemas.SALES) if source else read_table(spark, data_dir, "phone_sales")
    return tables.compact_table(df.select(schemas.SALES_COLUMNS), target, rows_per_file)


# Reference SQL: the raw sales rows of one partition value.
PARTITION_PRUNED_READ_SQL = "SELECT * FROM phone_sales WHERE customer_gender = 'Male'"

# Reference SQL: the bronze refresh report.
LAYER_REFRESH_SQL = (
    f"SELECT 'bronze' AS layer, '{BRONZE_NAME}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM phone_sales"
)
