"""Declared schemas of the sales tables.

Every read of a raw or layered table goes through one of these, so a file
written with a drifted schema fails at the scan instead of silently changing
the column types seen by the jobs downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw till sales and the bronze table built from them (same thirteen columns).
SALES = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("sold_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_gender", T.StringType()),
        T.StructField("mobile_model", T.StringType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)
SALES_COLUMNS = [f.name for f in SALES.fields]

# Audit log of loads into the sales table.
SALES_LOADS = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("base_load_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_path", T.StringType()),
    ]
)

SHOPPERS = T.StructType(
    [
        T.StructField("shopper_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("signup_at", T.TimestampType()),
    ]
)

# Sales keyed in by hand, in the other column vocabulary.
MANUAL_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("entered_at", T.TimestampType()),
        T.StructField("shopper_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("entered_by", T.StringType()),
    ]
)

# Store CSV exports, one text line per row.
SALE_CSV_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Typed rows parsed from store CSV exports.
CSV_SALES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("sale_ref", T.LongType()),
        T.StructField("sold_at", T.TimestampType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("mobile_model", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("payment", T.StringType()),
    ]
)

CSV_QUARANTINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

PREDICTION_LOG = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("shopper_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("actual", T.IntegerType()),
    ]
)

# Metrics logged by training runs.
MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("params", T.StringType()),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

PHONE_MODELS = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("launch_price", T.DoubleType()),
        T.StructField("released_at", T.TimestampType()),
    ]
)

# The five purchase features, in the order models consume them.
FEATURE_COLUMNS = [
    "total_transactions",
    "total_quantity",
    "total_spent",
    "avg_price",
    "unique_models_purchased",
]

BY_NAME = {
    "phone_sales": SALES,
    "sales_loads": SALES_LOADS,
    "shoppers": SHOPPERS,
    "manual_entries": MANUAL_ENTRIES,
    "sale_csv_lines": SALE_CSV_LINES,
    "prediction_log": PREDICTION_LOG,
    "model_runs": MODEL_RUNS,
    "stores": STORES,
    "phone_models": PHONE_MODELS,
}
