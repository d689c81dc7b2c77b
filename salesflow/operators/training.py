"""Labelled training data for the purchase-propensity model.

* ``spend_label``: a customer is a buyer when total spend is strictly above
  a threshold;
* ``training_set``: customer features joined with the label;
* ``train_test_split``: a reproducible hash split by customer;
* ``assemble_features``: the five features as one numeric vector;
* ``training_set_with_cutoff``: leak-free variant, features from sales
  before a cutoff and the label from spend after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesflow.functions.expressions import hash_unit_interval, strictly_above
from salesflow.operators.features import customer_features
from salesflow.schemas import FEATURE_COLUMNS


def spend_label(sales: DataFrame, key: str = "customer_id", threshold: float = 50000) -> DataFrame:
    """Per key: ``customer_total_spent`` and ``purchased`` (1 when spend > threshold).

    A NULL or NaN total, or one equal to the threshold, labels 0.
    """
    totals = sales.groupBy(key).agg(F.sum("price").alias("customer_total_spent"))
    return totals.withColumn(
        "purchased", strictly_above(F.col("customer_total_spent"), threshold).cast("int")
    )


def join_labels(features: DataFrame, labels: DataFrame, key: str = "customer_id") -> DataFrame:
    """Inner equi-join of features and labels on ``key``; NULL keys drop out."""
    return features.join(labels.select(key, "purchased"), key, "inner")


def label_features(features: DataFrame, key: str = "customer_id", threshold: float = 50000) -> DataFrame:
    """Feature rows of known customers with the spend label attached.

    The label is a function of ``total_spent`` (the same sum of non-NULL
    prices that ``spend_label`` thresholds), so it needs no second pass over
    the sales and no join.
    """
    known = features.where(F.col(key).isNotNull())
    return known.withColumn("purchased", strictly_above(F.col("total_spent"), threshold).cast("int"))


def training_set(sales: DataFrame, key: str = "customer_id", threshold: float = 50000) -> DataFrame:
    """One labelled row per non-NULL customer: the five features and ``purchased``."""
    return label_features(customer_features(sales, key), key, threshold)


def label_distribution(labelled: DataFrame, label: str = "purchased") -> DataFrame:
    """Rows per class and their percentage of all rows, rounded to 2 places.

    The total comes from a window over the per-class counts, one row per
    class.
    """
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select(
        label, "row_count", F.round(F.lit(100.0) * F.col("row_count") / total, 2).alias("percentage")
    )


def train_test_split(
    labelled: DataFrame, key: str = "customer_id", train: float = 0.8, seed: int = 42
) -> DataFrame:
    """Adds ``is_train``: a customer goes to training when its hash falls below ``train``.

    The hash depends only on the seed and the customer's own key, so the
    split is the same however the input is partitioned or ordered.
    """
    return labelled.withColumn("is_train", hash_unit_interval(seed, key) < F.lit(train))


def assemble_features(
    labelled: DataFrame, cols: list[str] | tuple[str, ...] = tuple(FEATURE_COLUMNS), output: str = "features"
) -> DataFrame:
    """Pack the feature columns, in order, into one ML vector column.

    A NULL feature becomes NaN, never 0, so every row stays and can be imputed later.
    """
    inputs = [f"_in_{i}" for i in range(len(cols))]
    present = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(n) for c, n in zip(cols, inputs)]
    assembler = VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="keep")
    return assembler.transform(labelled.select("*", *present)).drop(*inputs)


def features_as_array(assembled: DataFrame, column: str = "features") -> DataFrame:
    """The assembled vector as ``array<double>``."""
    return assembled.withColumn(column, vector_to_array(F.col(column)))


def training_set_with_cutoff(
    sales: DataFrame,
    cutoff: dt.datetime,
    threshold: float = 50000,
    key: str = "customer_id",
) -> DataFrame:
    """Features from sales before ``cutoff``, label from spend at or after it.

    Rows with a NULL sale time or key are ignored. One row per customer
    with a sale before the cutoff. Both sides come from one scan and one
    aggregate of conditional sums and a conditional distinct count.
    """
    ts = F.col("sold_at")
    before = ts < F.lit(cutoff)
    after = ts >= F.lit(cutoff)
    rows = sales.where(ts.isNotNull() & F.col(key).isNotNull())
    per_customer = rows.groupBy(key).agg(
        F.count_if(before).alias("total_transactions"),
        F.sum(F.when(before, F.col("units_sold"))).alias("total_quantity"),
        F.sum(F.when(before, F.col("price"))).alias("total_spent"),
        F.avg(F.when(before, F.col("price"))).alias("avg_price"),
        F.count_distinct(F.when(before, F.col("mobile_model"))).alias("unique_models_purchased"),
        F.sum(F.when(after, F.col("price"))).alias("_later_spent"),
    )
    return per_customer.where(F.col("total_transactions") > 0).select(
        key,
        "total_transactions",
        "total_quantity",
        "total_spent",
        "avg_price",
        "unique_models_purchased",
        strictly_above(F.col("_later_spent"), threshold).cast("int").alias("purchased"),
    )


# Reference SQL: spend label per customer at the default threshold.
SPEND_LABEL_SQL = """
SELECT customer_id, sum(price) AS customer_total_spent,
       CAST(CASE WHEN sum(price) > 50000 AND NOT isnan(sum(price)) THEN 1 ELSE 0 END AS INTEGER) AS purchased
FROM phone_sales GROUP BY customer_id
"""

# Reference SQL: customer features joined with the spend label.
TRAINING_SET_SQL = """
WITH f AS (SELECT customer_id, CAST(count(*) AS BIGINT) AS total_transactions,
                  CAST(sum(units_sold) AS BIGINT) AS total_quantity, sum(price) AS total_spent,
                  avg(price) AS avg_price, CAST(count(DISTINCT mobile_model) AS BIGINT) AS unique_models_purchased
           FROM phone_sales GROUP BY customer_id),
     l AS (SELECT customer_id,
                  CAST(CASE WHEN sum(price) > 50000 AND NOT isnan(sum(price)) THEN 1 ELSE 0 END AS INTEGER) AS purchased
           FROM phone_sales GROUP BY customer_id)
SELECT f.*, l.purchased FROM f JOIN l ON f.customer_id = l.customer_id
"""

# Reference SQL: class counts and shares of the training set.
LABEL_DISTRIBUTION_SQL = f"""
WITH t AS ({TRAINING_SET_SQL})
SELECT purchased, CAST(count(*) AS BIGINT) AS row_count,
       round(100.0 * count(*) / (SELECT count(*) FROM t), 2) AS percentage
FROM t GROUP BY purchased
"""

# Reference SQL: leak-free training set with a 2025-07-01 UTC cutoff.
PROPENSITY_TRAINING_SET_CUTOFF_SQL = """
WITH s AS (SELECT * FROM phone_sales WHERE sold_at IS NOT NULL AND customer_id IS NOT NULL),
     b AS (SELECT * FROM s WHERE sold_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
     a AS (SELECT customer_id, sum(price) AS later FROM s
           WHERE sold_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY customer_id),
     f AS (SELECT customer_id, CAST(count(*) AS BIGINT) AS total_transactions,
                  CAST(sum(units_sold) AS BIGINT) AS total_quantity, sum(price) AS total_spent,
                  avg(price) AS avg_price, CAST(count(DISTINCT mobile_model) AS BIGINT) AS unique_models_purchased
           FROM b GROUP BY customer_id)
SELECT f.*, CAST(CASE WHEN a.later > 50000 AND NOT isnan(a.later) THEN 1 ELSE 0 END AS INTEGER) AS purchased
FROM f LEFT JOIN a ON f.customer_id = a.customer_id
"""

# Reference SQL: the feature vector of each labelled customer, NaN where a feature is missing.
ASSEMBLE_FEATURES_SQL = f"""
WITH t AS ({TRAINING_SET_SQL})
SELECT customer_id,
       [coalesce(CAST(f AS DOUBLE), 'nan'::DOUBLE) FOR f IN
        [total_transactions, total_quantity, total_spent, avg_price, unique_models_purchased]] AS features,
       purchased
FROM t
"""
