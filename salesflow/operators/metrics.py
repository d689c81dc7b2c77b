"""Model evaluation on Spark: exact ROC AUC, per group, and run leaderboards.

``exact_auc`` is the rank-sum (Mann-Whitney) AUC: the probability that a
random positive scores above a random negative, ties counting one half,
over all pairs, with no binning. It needs, for every distinct score, the
number of negatives scored below it: a prefix sum in score order.

A prefix sum over one global order would put every distinct score in one
task. Instead the distinct scores are cut into ranges at approximate
quantiles (a list of cut points, bounded by the number of ranges), each
range's prefix sum is taken in its own task, and a small table of
negatives per range supplies the offset of every range. Rows are first
reduced to one row per (group, score) with map-side partial aggregation, so
neither a hot score value nor a hot group concentrates rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesflow.functions.expressions import utc_month
from salesflow.session import checkpointed

SCORES_PER_RANGE = 250_000


def _score_ranges(per_score: DataFrame, score: str, rows_per_range: int) -> tuple[DataFrame, int]:
    n = per_score.count()
    n_ranges = max(1, math.ceil(n / rows_per_range))
    if n_ranges == 1:
        return per_score.withColumn("_range", F.lit(0.0)), 1
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = sorted({c for c in per_score.approxQuantile(score, probs, 1.0 / (4 * n_ranges)) if not math.isnan(c)})
    splits = [-math.inf, *cuts, math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=score, outputCol="_range", handleInvalid="keep")
    return bucketizer.transform(per_score), len(splits)


def exact_auc(
    scored: DataFrame,
    score: str,
    label: str,
    group_cols: list[str] | tuple[str, ...] = (),
    rows_per_range: int = SCORES_PER_RANGE,
) -> DataFrame:
    """Exact AUC per group: columns ``*group_cols, positives, negatives, auc, mean_score``.

    Rows with a NULL score or label are ignored; duplicates count each
    time. ``auc`` is NULL unless both classes occur in the group. The
    per-score counts are checkpointed once, since sizing the ranges and the
    final pass both read them.
    """
    groups = list(group_cols)
    counted = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    per_score = checkpointed(
        counted.groupBy(*groups, score).agg(
            F.count_if(F.col(label) == 1).alias("_pos"),
            F.count_if(F.col(label) == 0).alias("_neg"),
        )
    )
    ranged, n_ranges = _score_ranges(per_score, score, rows_per_range)
    in_range = Window.partitionBy(*groups, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(in_range), F.lit(0)))
    if n_ranges == 1:
        joined = within.withColumn("_offset", F.lit(0))
    else:
        per_range = ranged.groupBy(*groups, "_range").agg(F.sum("_neg").alias("_range_neg"))
        earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_range.withColumn(
            "_offset", F.coalesce(F.sum("_range_neg").over(earlier), F.lit(0))
        ).drop("_range_neg")
        joined = within.join(offsets, [*groups, "_range"])
    below = F.col("_offset") + F.col("_neg_before")
    summary = joined.groupBy(*groups).agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(F.col("_pos").cast("double") * (below.cast("double") + 0.5 * F.col("_neg"))).alias("_wins"),
        (F.sum(F.col(score) * (F.col("_pos") + F.col("_neg"))) / F.sum(F.col("_pos") + F.col("_neg"))).alias(
            "mean_score"
        ),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return summary.select(*groups, "positives", "negatives", auc.alias("auc"), "mean_score")


def roc_auc(scored: DataFrame, score: str = "score", label: str = "actual") -> DataFrame:
    """One row: exact AUC, positives and negatives (zero counts on empty input)."""
    per = exact_auc(scored, score, label)
    return per.select(
        "auc",
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
    )


def auc_by_model_version(log: DataFrame, version: str = "model_version") -> DataFrame:
    """Exact AUC of logged predictions per served model version."""
    return exact_auc(log, "score", "actual", [version])


def auc_by_period(log: DataFrame) -> DataFrame:
    """Exact AUC of logged predictions per calendar month of ``scored_at`` (UTC)."""
    with_period = log.withColumn("period", utc_month(log, "scored_at"))
    return exact_auc(with_period, "score", "actual", ["period"])


def auc_drop_trigger(log: DataFrame, baseline: float = 0.80, max_drop: float = 0.05) -> DataFrame:
    """AUC per month, flagging months below ``baseline - max_drop``."""
    per = auc_by_period(log)
    flagged = F.coalesce(F.col("auc") < F.lit(baseline - max_drop), F.lit(False))
    return per.select("period", "positives", "negatives", "auc", flagged.alias("flagged"))


def best_run_per_experiment(runs: DataFrame, metric: str = "AUC") -> DataFrame:
    """The tracked run with the highest metric value in each experiment.

    Only rows whose metric equals ``metric`` ignoring case and whose value is
    neither NULL nor NaN count; identical repeated rows count once. Ties go
    to the earlier ``logged_at``, then the smaller ``run_id``. The choice is
    one aggregate (the minimum of a struct led by the negated value), so it
    combines map-side like any other.
    """
    counted = runs.where(
        (F.lower("metric") == F.lit(metric.lower())) & F.col("value").isNotNull() & ~F.isnan("value")
    ).distinct()
    best = counted.groupBy("experiment").agg(
        F.min(F.struct((-F.col("value")).alias("neg"), "logged_at", "run_id", "run_name", "model_path")).alias("_b"),
        F.countDistinct("run_id").alias("runs"),
    )
    return best.select(
        "experiment",
        F.col("_b.run_id").alias("run_id"),
        F.col("_b.run_name").alias("run_name"),
        (-F.col("_b.neg")).alias("auc"),
        F.col("_b.model_path").alias("model_path"),
        F.col("_b.logged_at").alias("logged_at"),
        "runs",
    )


def top_buyers(log: DataFrame, k: int = 10, key: str = "shopper_id") -> DataFrame:
    """The ``k`` shoppers with the highest latest propensity score.

    A shopper's score is that of its latest row by (scored_at,
    prediction_id), picked by a struct maximum with map-side combining;
    shoppers whose latest score is NULL are left out. Ties go to the smaller
    shopper id. ``orderBy`` next to ``limit`` plans as a distributed top-k.
    """
    latest = log.groupBy(key).agg(F.max(F.struct("scored_at", "prediction_id", "score")).alias("_l"))
    scored = latest.select(key, F.col("_l.score").alias("buy_probability")).where(
        F.col("buy_probability").isNotNull()
    )
    top = scored.orderBy(F.col("buy_probability").desc(), F.col(key).asc()).limit(k)
    ranked = Window.orderBy(F.col("buy_probability").desc(), F.col(key).asc())
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), key, "buy_probability")


# Reference SQL: exact AUC of logged predictions against observed labels.
ROC_AUC_SQL = """
WITH c AS (SELECT score, actual FROM prediction_log WHERE score IS NOT NULL AND actual IS NOT NULL),
     s AS (SELECT score, count(*) FILTER (WHERE actual = 1) AS p, count(*) FILTER (WHERE actual = 0) AS n
           FROM c GROUP BY score),
     r AS (SELECT score, p, n,
                  coalesce(sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
           FROM s)
SELECT CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc,
       CAST(coalesce(sum(p), 0) AS BIGINT) AS positives, CAST(coalesce(sum(n), 0) AS BIGINT) AS negatives
FROM r
"""

# Reference SQL: exact AUC, class counts and mean score per model version.
AUC_BY_MODEL_VERSION_SQL = """
WITH c AS (SELECT model_version, score, actual FROM prediction_log WHERE score IS NOT NULL AND actual IS NOT NULL),
     s AS (SELECT model_version, score, count(*) FILTER (WHERE actual = 1) AS p,
                  count(*) FILTER (WHERE actual = 0) AS n, count(*) AS m
           FROM c GROUP BY model_version, score),
     r AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY model_version ORDER BY score
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
           FROM s)
SELECT model_version, CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc,
       sum(score * m) / sum(m) AS mean_score
FROM r GROUP BY model_version
"""

# Reference SQL: exact AUC per UTC month, flagged below 0.80 - 0.05.
AUC_DROP_TRIGGER_SQL = """
WITH c AS (SELECT strftime(scored_at AT TIME ZONE 'UTC', '%Y-%m') AS period, score, actual FROM prediction_log
           WHERE score IS NOT NULL AND actual IS NOT NULL),
     s AS (SELECT period, score, count(*) FILTER (WHERE actual = 1) AS p,
                  count(*) FILTER (WHERE actual = 0) AS n
           FROM c GROUP BY period, score),
     r AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY period ORDER BY score
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
           FROM s),
     a AS (SELECT period, CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives,
                  CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc
           FROM r GROUP BY period)
SELECT period, positives, negatives, auc, coalesce(auc < 0.80 - 0.05, false) AS flagged FROM a
"""

# Reference SQL: best AUC run per experiment.
BEST_RUN_PER_EXPERIMENT_SQL = """
WITH c AS (SELECT DISTINCT * FROM model_runs
           WHERE lower(metric) = 'auc' AND value IS NOT NULL AND NOT isnan(value)),
     n AS (SELECT experiment, count(DISTINCT run_id) AS runs FROM c GROUP BY experiment),
     r AS (SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY value DESC, logged_at ASC, run_id ASC,
                                         run_name ASC, model_path ASC NULLS FIRST) AS rn
           FROM c)
SELECT r.experiment, r.run_id, r.run_name, r.value AS auc, r.model_path, r.logged_at, CAST(n.runs AS BIGINT) AS runs
FROM r JOIN n ON r.experiment = n.experiment WHERE r.rn = 1
"""

# Reference SQL: top 10 shoppers by their latest score.
TOP_BUYERS_SQL = """
WITH l AS (SELECT shopper_id, score,
                  row_number() OVER (PARTITION BY shopper_id ORDER BY scored_at DESC, prediction_id DESC,
                                     score DESC NULLS LAST) AS rn
           FROM prediction_log),
     s AS (SELECT shopper_id, score FROM l WHERE rn = 1 AND score IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY score DESC, shopper_id ASC) AS INTEGER) AS rank,
       shopper_id, score AS buy_probability
FROM s ORDER BY score DESC, shopper_id ASC LIMIT 10
"""
