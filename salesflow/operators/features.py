"""Purchase features per key: the silver feature table.

Per key value (a customer by default, or the gender as typed, the original
silver grouping) the five features are:

* ``total_transactions``: rows in the group, duplicates counted;
* ``total_quantity``: sum of non-NULL ``units_sold``;
* ``total_spent``: sum of non-NULL ``price`` (price is the line amount and is
  not multiplied by units);
* ``avg_price``: mean of non-NULL ``price``;
* ``unique_models_purchased``: distinct non-NULL ``mobile_model`` strings,
  compared exactly as stored.

NULL keys form one group. A NaN price makes ``total_spent`` and ``avg_price``
NaN.

All five features are one aggregate with a single distinct count, which
Catalyst plans without row expansion: a partial aggregate per (key, model)
combines every row of a hot key (the walk-in account holds a tenth of the
sales) down to one row per model and partition before the shuffle, then
the rows are merged per key. Measured against a hand-written two-level
aggregation the plan is the same and slightly faster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purchase_features(
    sales: DataFrame,
    key: str = "customer_id",
    units: str = "units_sold",
    price: str = "price",
    model: str = "mobile_model",
) -> DataFrame:
    """The five purchase features per value of ``key`` (exact distinct models)."""
    return sales.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(units).alias("total_quantity"),
        F.sum(price).alias("total_spent"),
        F.avg(price).alias("avg_price"),
        F.count_distinct(F.col(model)).alias("unique_models_purchased"),
    )


def customer_features(sales: DataFrame, key: str = "customer_id") -> DataFrame:
    """Silver customer features: the purchase features per customer."""
    return purchase_features(sales, key=key)


def gender_features(sales: DataFrame, key: str = "customer_gender") -> DataFrame:
    """The purchase features per customer gender exactly as typed."""
    return purchase_features(sales, key=key)


def approx_customer_features(sales: DataFrame, key: str = "customer_id", log_buckets: int = 14) -> DataFrame:
    """Customer features with the distinct-model count estimated by a HyperLogLog sketch.

    The four other features stay exact. A sketch starts as a short list of
    hashes, exact for customers with few models, and never grows beyond
    ``2**log_buckets`` buckets, for a standard error of about 0.8%.
    """
    return sales.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("units_sold").alias("total_quantity"),
        F.sum("price").alias("total_spent"),
        F.avg("price").alias("avg_price"),
        F.hll_sketch_estimate(F.hll_sketch_agg("mobile_model", log_buckets)).alias("unique_models_purchased"),
    )


def features_sql(key: str) -> str:
    """Reference SQL for the purchase features per ``key`` over ``phone_sales``."""
    return f"""
SELECT {key},
       CAST(count(*) AS BIGINT)                AS total_transactions,
       CAST(sum(units_sold) AS BIGINT)         AS total_quantity,
       sum(price)                              AS total_spent,
       avg(price)                              AS avg_price,
       CAST(count(DISTINCT mobile_model) AS BIGINT) AS unique_models_purchased
FROM phone_sales
GROUP BY {key}
"""


# Reference SQL: purchase features per customer.
CUSTOMER_FEATURES_SQL = features_sql("customer_id")

# Reference SQL: purchase features per gender as typed.
GENDER_FEATURES_SQL = features_sql("customer_gender")
