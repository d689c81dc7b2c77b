"""Parsing store CSV export lines into typed sales rows, with a quarantine.

Each input row is one text line of a store's CSV export, keyed by
``line_id`` and located by ``file_name`` and ``line_no``. Parsing runs per
line with built-in expressions only (regular expressions and ``try_`` casts
inside generated code), so it needs no grouping by file, no Python, and the
same expressions serve the batch job and the streaming job.

Rules, in order:

1. A leading byte-order mark and trailing carriage returns are stripped.
2. Lines that are then empty, or equal to the header, are skipped.
3. The line must be well-formed CSV (comma separated; double quotes
   enclose a field and ``""`` is a quote inside one) with exactly ten
   fields.
4. ``sale_ref`` and ``units`` are integers; ``price`` is a decimal with a
   point; ``sold_at`` is ``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS``, a
   valid time read as UTC; ``store_id`` and ``customer_id`` are empty or
   integers.
5. Good lines become one typed row each (empty text fields become NULL,
   other text is kept as is); every other non-skipped line goes to the
   quarantine with the first rule it breaks as ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.session import checkpointed

# The header line of every export, as the stores write it.
HEADER = "sale_ref,sold_at,store_id,customer_id,customer_name,gender,mobile_model,units,price,payment"
FIELD_NAMES = HEADER.split(",")

# Possessive runs: fields of any length match without a step on the stack per character.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
# Each field is matched with the comma before it (the line gets a leading
# comma), so every match consumes a separator and an empty first field
# cannot produce an empty match that skips the next field.
_SPLIT = rf",({_FIELD})"
# \z is the very end of the text; $ would also match before a last line break.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _clean_line(line: Column) -> Column:
    no_bom = F.regexp_replace(line, "^﻿", "")
    return F.regexp_replace(no_bom, "\r+$", "")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def _integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _parse_columns(lines: DataFrame) -> DataFrame:
    # Staged projections: each field is split, unquoted and typed once, and
    # later stages refer to the columns instead of repeating the expressions.
    text = _clean_line(F.col("line"))
    staged = lines.select("*", text.alias("_text"))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(_SPLIT), 1)
    staged = staged.select("*", fields.alias("_found"))
    # A line is well formed when its fields and their commas are all there is.
    whole = F.array_join("_found", ",") == F.col("_text")
    staged = staged.select("*", F.when(whole, F.col("_found")).alias("_fields"))
    staged = staged.select(
        "*", *[_unquote(F.get(F.col("_fields"), i)).alias(f"_r_{name}") for i, name in enumerate(FIELD_NAMES)]
    )
    staged = staged.select(
        "*", *[F.when(F.col(f"_r_{name}") != "", F.col(f"_r_{name}")).alias(f"_v_{name}") for name in FIELD_NAMES]
    )
    v = {name: F.col(f"_v_{name}") for name in FIELD_NAMES}
    stamp = F.regexp_replace(v["sold_at"], "T", " ")
    parsed = {
        "sale_ref": _integer(v["sale_ref"]),
        "sold_at": F.when(
            F.coalesce(v["sold_at"].rlike(_TIME), F.lit(False)),
            F.try_to_timestamp(F.concat(stamp, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
        ),
        "store_id": _integer(v["store_id"]),
        "customer_id": _integer(v["customer_id"]),
        "units": _integer(v["units"]),
        "price": F.when(F.coalesce(v["price"].rlike(_DECIMAL), F.lit(False)), v["price"].try_cast("double")),
    }
    staged = staged.select("*", *[expr.alias(f"_p_{name}") for name, expr in parsed.items()])
    p = {name: F.col(f"_p_{name}") for name in parsed}
    checks = [
        (F.col("_fields").isNull(), "malformed CSV quoting"),
        (F.size("_fields") != len(FIELD_NAMES), "expected 10 fields"),
        (p["sale_ref"].isNull(), "sale_ref is not an integer"),
        (p["sold_at"].isNull(), "sold_at is not a valid YYYY-MM-DD HH:MM:SS time"),
        (v["store_id"].isNotNull() & p["store_id"].isNull(), "store_id is not an integer"),
        (v["customer_id"].isNotNull() & p["customer_id"].isNull(), "customer_id is not an integer"),
        (p["units"].isNull(), "units is not an integer"),
        (p["price"].isNull(), "price is not a decimal with a point"),
    ]
    reason = F.lit(None).cast("string")
    for failed, why in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(why)).otherwise(reason)
    skipped = (F.col("_text") == "") | (F.col("_text") == HEADER)
    return staged.select("*", skipped.alias("_skip"), reason.alias("_reason"))


def parse_sale_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into (good typed rows, quarantined lines with a reason).

    The parsed row leaves the projections through ``inline``; a generator is
    a barrier that keeps the good/bad filters from being pushed below the
    parsing, which would inline every field expression into the filter. The
    parsed rows are checkpointed, so both results come from one parse.
    """
    staged = _parse_columns(lines).where(~F.col("_skip"))
    parsed = staged.select(
        F.inline(
            F.array(
                F.struct(
                    "line_id",
                    "file_name",
                    "line_no",
                    "line",
                    F.col("_reason").alias("reason"),
                    F.col("_p_sale_ref").alias("sale_ref"),
                    F.col("_p_sold_at").alias("sold_at"),
                    F.col("_p_store_id").alias("store_id"),
                    F.col("_p_customer_id").alias("customer_id"),
                    F.col("_v_customer_name").alias("customer_name"),
                    F.col("_v_gender").alias("gender"),
                    F.col("_v_mobile_model").alias("mobile_model"),
                    F.col("_p_units").alias("units"),
                    F.col("_p_price").alias("price"),
                    F.col("_v_payment").alias("payment"),
                )
            )
        )
    )
    parsed = checkpointed(parsed)
    good = parsed.where(F.col("reason").isNull()).select([f.name for f in schemas.CSV_SALES.fields])
    bad = parsed.where(F.col("reason").isNotNull()).select([f.name for f in schemas.CSV_QUARANTINE.fields])
    return good, bad


def as_bronze_rows(good: DataFrame, load_id: int, ingested_at) -> DataFrame:
    """Typed export rows in the bronze sales schema, stamped with a load."""
    return good.select(
        F.col("sale_ref").alias("sale_id"),
        "sold_at",
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
        F.lit(load_id).cast("bigint").alias("load_id"),
        "store_id",
        "customer_id",
        "customer_name",
        F.col("gender").alias("customer_gender"),
        "mobile_model",
        F.col("units").alias("units_sold"),
        "price",
        F.col("payment").alias("payment_method"),
        F.lit(None).cast("string").alias("notes"),
    ).select([F.col(f.name).cast(f.dataType) for f in schemas.SALES.fields])


# The same field for DuckDB, whose matcher knows no possessive runs and needs none.
_SQL_FIELD = _FIELD.replace("*+", "*")
_SQL_SPLIT = rf",({_SQL_FIELD})"


def _sql_field(i: int) -> str:
    raw = f"fields[{i}]"
    unquoted = f"""CASE WHEN starts_with({raw}, '"') THEN replace(substr({raw}, 2, length({raw}) - 2), '""', '"') ELSE {raw} END"""
    return f"nullif({unquoted}, '')"


# Reference SQL: the good rows parsed from the store CSV export lines.
CSV_SALES_INGEST_SQL = f"""
WITH l AS (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r+$', '') AS t
  FROM sale_csv_lines),
k AS (SELECT * FROM l WHERE t <> '' AND t <> '{HEADER}'),
f AS (SELECT line_id,
             CASE WHEN regexp_full_match(t, '{_SQL_FIELD}(?:,{_SQL_FIELD})*')
                  THEN regexp_extract_all(',' || t, '{_SQL_SPLIT}', 1) END AS fields
      FROM k),
v AS (SELECT line_id, len(fields) AS n,
             {", ".join(f"{_sql_field(i + 1)} AS {name}" for i, name in enumerate(FIELD_NAMES))}
      FROM f WHERE fields IS NOT NULL),
p AS (SELECT line_id, n,
             CASE WHEN regexp_full_match(sale_ref, '[+-]?[0-9]+') THEN TRY_CAST(sale_ref AS BIGINT) END AS p_ref,
             CASE WHEN regexp_full_match(sold_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime(replace(sold_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS p_sold,
             store_id, CASE WHEN regexp_full_match(store_id, '[+-]?[0-9]+') THEN TRY_CAST(store_id AS BIGINT) END AS p_store,
             customer_id,
             CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+') THEN TRY_CAST(customer_id AS BIGINT) END AS p_cust,
             customer_name, gender, mobile_model,
             CASE WHEN regexp_full_match(units, '[+-]?[0-9]+') THEN TRY_CAST(units AS BIGINT) END AS p_units,
             CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END AS p_price,
             payment
      FROM v)
SELECT line_id, p_ref AS sale_ref, p_sold AS sold_at, p_store AS store_id, p_cust AS customer_id,
       customer_name, gender, mobile_model, p_units AS units, p_price AS price, payment
FROM p
WHERE n = 10 AND p_ref IS NOT NULL AND p_sold IS NOT NULL AND (store_id IS NULL OR p_store IS NOT NULL)
  AND (customer_id IS NULL OR p_cust IS NOT NULL) AND p_units IS NOT NULL AND p_price IS NOT NULL
"""
