"""Retraining signals: model decay and new entities in recent sales.

* ``new_entity_trigger``: how many customers and products in sales since a
  cutoff were never seen before it;
* ``retraining_signals``: one decision combining that with the monthly AUC
  drop of logged predictions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def new_entity_trigger(
    sales: DataFrame,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    max_share: float = 0.2,
    entities: dict[str, str] | None = None,
) -> DataFrame:
    """Per entity: distinct values since the cutoff, those new, their share, a flag.

    Training rows are sold before ``cutoff``, current rows at or after it;
    rows without a sale time are ignored. Every entity is handled in one
    scan: each row emits one (entity, value) pair per entity, and one
    aggregation per (entity, value) records whether the value occurs before
    and after the cutoff.
    """
    entities = entities or {"customer": "customer_id", "product": "mobile_model"}
    ts = F.col("sold_at")
    pairs = sales.where(ts.isNotNull()).select(
        (ts >= F.lit(cutoff)).alias("_current"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("entity"), F.col(col).cast("string").alias("value"))
                    for name, col in entities.items()
                ]
            )
        ).alias("_p"),
    )
    seen = (
        pairs.where(F.col("_p.value").isNotNull())
        .groupBy(F.col("_p.entity").alias("entity"), F.col("_p.value").alias("value"))
        .agg(F.max("_current").alias("in_current"), F.min("_current").alias("_min_current"))
    )
    # _min_current is false exactly when the value also occurs before the cutoff.
    per_entity = seen.groupBy("entity").agg(
        F.count_if("in_current").alias("current_count"),
        F.count_if(F.col("in_current") & F.col("_min_current")).alias("new_count"),
    )
    names = sales.sparkSession.createDataFrame([(n,) for n in entities], "entity string")
    out = names.join(per_entity, "entity", "left").select(
        "entity",
        F.coalesce("current_count", F.lit(0)).cast("bigint").alias("current_count"),
        F.coalesce("new_count", F.lit(0)).cast("bigint").alias("new_count"),
    )
    share = F.when(F.col("current_count") > 0, F.col("new_count") / F.col("current_count"))
    return out.withColumn("new_share", share).withColumn(
        "flagged", F.coalesce(F.col("new_share") > F.lit(max_share), F.lit(False))
    )


def retraining_signals(auc_by_month: DataFrame, new_entities: DataFrame, recent_months: int = 3) -> DataFrame:
    """One retraining decision.

    ``flagged_periods``: months flagged for an AUC drop; ``latest_auc``:
    AUC of the latest month that has one; the new-customer and new-product
    shares; ``retrain`` when any of the latest ``recent_months`` months with
    counted rows is flagged, or either new-entity row is flagged. All inputs
    are small per-month and per-entity tables.
    """
    newest_first = Window.orderBy(F.col("period").desc())
    ranked = auc_by_month.withColumn("_recency", F.row_number().over(newest_first))
    months = ranked.agg(
        F.count_if("flagged").alias("flagged_periods"),
        F.max_by("auc", F.when(F.col("auc").isNotNull(), F.col("period"))).alias("latest_auc"),
        F.coalesce(F.max(F.col("flagged") & (F.col("_recency") <= recent_months)), F.lit(False)).alias("_recent"),
    )
    ents = new_entities.agg(
        F.max(F.when(F.col("entity") == "customer", F.col("new_share"))).alias("new_customer_share"),
        F.max(F.when(F.col("entity") == "product", F.col("new_share"))).alias("new_product_share"),
        F.coalesce(F.max("flagged"), F.lit(False)).alias("_ent_flag"),
    )
    one_row = months.unionByName(ents, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("flagged_periods", "latest_auc", "_recent")],
        *[F.max(c).alias(c) for c in ("new_customer_share", "new_product_share", "_ent_flag")],
    )
    return one_row.select(
        F.col("flagged_periods").cast("bigint").alias("flagged_periods"),
        "latest_auc",
        "new_customer_share",
        "new_product_share",
        (F.col("_recent") | F.col("_ent_flag")).alias("retrain"),
    )


# Reference SQL: new customers and products since 2025-07-01 UTC.
NEW_ENTITY_TRIGGER_SQL = """
WITH s AS (SELECT * FROM phone_sales WHERE sold_at IS NOT NULL),
     v AS (SELECT 'customer' AS entity, CAST(customer_id AS VARCHAR) AS value,
                  sold_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS cur FROM s WHERE customer_id IS NOT NULL
           UNION ALL
           SELECT 'product', mobile_model, sold_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' FROM s
           WHERE mobile_model IS NOT NULL),
     g AS (SELECT entity, value, bool_or(cur) AS in_cur, bool_and(cur) AS only_cur FROM v GROUP BY entity, value),
     e AS (SELECT entity, CAST(count(*) FILTER (WHERE in_cur) AS BIGINT) AS current_count,
                  CAST(count(*) FILTER (WHERE in_cur AND only_cur) AS BIGINT) AS new_count
           FROM g GROUP BY entity)
SELECT entity, current_count, new_count,
       CASE WHEN current_count > 0 THEN new_count / current_count END AS new_share,
       coalesce(CASE WHEN current_count > 0 THEN new_count / current_count END > 0.2, false) AS flagged
FROM e
"""


def _retraining_signals_sql() -> str:
    from salesflow.operators.metrics import AUC_DROP_TRIGGER_SQL

    return f"""
WITH a AS ({AUC_DROP_TRIGGER_SQL}),
     e AS ({NEW_ENTITY_TRIGGER_SQL}),
     r AS (SELECT *, row_number() OVER (ORDER BY period DESC) AS recency FROM a)
SELECT CAST((SELECT count(*) FROM a WHERE flagged) AS BIGINT) AS flagged_periods,
       (SELECT auc FROM a WHERE auc IS NOT NULL ORDER BY period DESC LIMIT 1) AS latest_auc,
       (SELECT new_share FROM e WHERE entity = 'customer') AS new_customer_share,
       (SELECT new_share FROM e WHERE entity = 'product') AS new_product_share,
       coalesce((SELECT bool_or(flagged) FROM r WHERE recency <= 3), false)
         OR coalesce((SELECT bool_or(flagged) FROM e), false) AS retrain
"""


# Reference SQL: the combined retraining decision at the default settings.
RETRAINING_SIGNALS_SQL = _retraining_signals_sql()
