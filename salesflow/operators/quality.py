"""Row validation and de-duplication of sales.

* ``clean_sales`` keeps the rows that have every required field and a
  positive quantity and price;
* ``latest_sale_versions`` resolves re-sent and corrected sales to one row
  per ``sale_id``;
* ``feature_quality_checks`` validates a feature table before it is
  published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.schemas import FEATURE_COLUMNS

DEFAULT_REQUIRED = ("customer_id", "mobile_model", "units_sold", "price")


def valid_sale(required: tuple[str, ...] | list[str] = DEFAULT_REQUIRED) -> Column:
    """True when a sales row passes the cleaning rule.

    Every required column is non-NULL, ``units_sold > 0`` and ``price > 0``.
    NaN orders above every number in Spark, so a NaN price is rejected
    explicitly. Empty or blank text counts as present. NULL-safe: the result
    is never NULL.
    """
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    cond = cond & F.coalesce(F.col("units_sold") > 0, F.lit(False))
    cond = cond & F.coalesce((F.col("price") > 0) & ~F.isnan(F.col("price")), F.lit(False))
    return cond


def clean_sales(
    sales: DataFrame,
    required: tuple[str, ...] | list[str] = DEFAULT_REQUIRED,
    dedupe: bool = False,
) -> DataFrame:
    """Rows passing ``valid_sale``; with ``dedupe``, exact copies appear once."""
    kept = sales.where(valid_sale(required))
    return kept.distinct() if dedupe else kept


def latest_sale_versions(sales: DataFrame, key: str = "sale_id") -> DataFrame:
    """One row per ``sale_id``: its latest version by (ingested_at, load_id).

    The newest version is the maximum of a struct led by the ordering
    columns, so the choice is made by an aggregate with map-side partial
    aggregation: copies of one hot sale collapse before the shuffle instead
    of piling into one window task. Remaining ties fall to the greatest
    remaining field values, so the result is deterministic.
    """
    rest = [c for c in sales.columns if c not in (key, "ingested_at", "load_id")]
    order = ["ingested_at", "load_id", *rest]
    newest = sales.groupBy(key).agg(F.max(F.struct(*order)).alias("_v"))
    return newest.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in sales.columns])


def feature_quality_checks(features: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row of checks on a feature table.

    total_rows; distinct_keys (NULL counting as one); null_key_rows; and
    null_feature_rows, rows where any of the five features is NULL (NaN is
    a value).
    """
    any_null = F.lit(False)
    for c in FEATURE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    per_key = features.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(key).isNull()).alias("_null_key"),
        F.count_if(any_null).alias("_null_feature"),
    )
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.coalesce(F.sum("_null_key"), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.sum("_null_feature"), F.lit(0)).cast("bigint").alias("null_feature_rows"),
    )


def enforce_unique_keys(features: DataFrame, key: str = "customer_id") -> DataFrame:
    """Raise when a key repeats in the feature table; return the checks row."""
    checks = feature_quality_checks(features, key)
    row = checks.first()
    if row is not None and row["total_rows"] != row["distinct_keys"]:
        raise ValueError(
            f"feature table keys repeat: {row['total_rows']} rows for {row['distinct_keys']} keys"
        )
    return checks


# Reference SQL: sales rows passing the default cleaning rule, duplicates kept.
CLEAN_SALES_SQL = """
SELECT * FROM phone_sales
WHERE customer_id IS NOT NULL AND mobile_model IS NOT NULL AND units_sold IS NOT NULL
  AND price IS NOT NULL AND units_sold > 0 AND price > 0 AND NOT isnan(price)
"""

# Reference SQL: latest version of each sale by (ingested_at, load_id), then the
# greatest remaining fields, the same tie-break as the struct maximum.
LATEST_SALE_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sale_id
    ORDER BY ingested_at DESC, load_id DESC, sold_at DESC NULLS LAST, store_id DESC NULLS LAST,
             customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, customer_gender DESC NULLS LAST,
             mobile_model DESC NULLS LAST, units_sold DESC NULLS LAST, price DESC NULLS LAST,
             payment_method DESC NULLS LAST, notes DESC NULLS LAST) AS rn
  FROM phone_sales
) WHERE rn = 1
"""

# Reference SQL: checks of the customer feature table built from the sales.
SILVER_QUALITY_CHECKS_SQL = """
WITH f AS (
  SELECT customer_id, count(*) AS total_transactions, sum(units_sold) AS total_quantity,
         sum(price) AS total_spent, avg(price) AS avg_price,
         count(DISTINCT mobile_model) AS unique_models_purchased
  FROM phone_sales GROUP BY customer_id
)
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE total_transactions IS NULL OR total_quantity IS NULL OR total_spent IS NULL
                              OR avg_price IS NULL OR unique_models_purchased IS NULL) AS BIGINT) AS null_feature_rows
FROM f
"""
