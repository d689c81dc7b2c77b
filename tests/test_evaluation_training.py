import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from salesflow.operators import metrics, monitoring, training
from salesflow.plans import evaluation as eval_jobs
from salesflow.plans import training as training_jobs
from salesflow.sources.tables import read_table
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (eval_jobs.roc_auc, metrics.ROC_AUC_SQL),
        (eval_jobs.auc_by_model_version, metrics.AUC_BY_MODEL_VERSION_SQL),
        (eval_jobs.auc_drop_trigger, metrics.AUC_DROP_TRIGGER_SQL),
        (eval_jobs.best_run_per_experiment, metrics.BEST_RUN_PER_EXPERIMENT_SQL),
        (eval_jobs.top_buyers, metrics.TOP_BUYERS_SQL),
        (eval_jobs.new_entity_trigger, monitoring.NEW_ENTITY_TRIGGER_SQL),
        (eval_jobs.retraining_signals, monitoring.RETRAINING_SIGNALS_SQL),
        (training_jobs.spend_label, training.SPEND_LABEL_SQL),
        (training_jobs.training_set, training.TRAINING_SET_SQL),
        (training_jobs.label_distribution, training.LABEL_DISTRIBUTION_SQL),
        (training_jobs.propensity_training_set_cutoff, training.PROPENSITY_TRAINING_SET_CUTOFF_SQL),
        (training_jobs.assemble_features, training.ASSEMBLE_FEATURES_SQL),
    ],
)
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_matches_sql(job(spark, sf001), duck, sql)


@pytest.mark.parametrize(
    "job, sql",
    [
        (eval_jobs.roc_auc, metrics.ROC_AUC_SQL),
        (eval_jobs.top_buyers, metrics.TOP_BUYERS_SQL),
        (eval_jobs.best_run_per_experiment, metrics.BEST_RUN_PER_EXPERIMENT_SQL),
        (training_jobs.training_set, training.TRAINING_SET_SQL),
    ],
)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_small_example_with_ties(spark):
    pairs = [(0.9, 1), (0.6, 1), (0.6, 0), (0.3, 1), (0.1, 0)]
    df = spark.createDataFrame(pairs, "score double, actual int")
    row = metrics.roc_auc(df).first()
    assert row["auc"] == pytest.approx(0.75)
    assert (row["positives"], row["negatives"]) == (3, 2)


@pytest.mark.parametrize("rows_per_range", [1, 3, 1000])
def test_auc_matches_brute_force_across_score_ranges(spark, rows_per_range):
    rng = random.Random(7)
    pairs = [(round(rng.random(), 2), rng.randint(0, 1)) for _ in range(300)] + [(None, 1), (0.5, None)]
    df = spark.createDataFrame(pairs, "score double, actual int")
    got = metrics.exact_auc(df, "score", "actual", rows_per_range=rows_per_range).first()
    counted = [(s, y) for s, y in pairs if s is not None and y is not None]
    assert got["auc"] == pytest.approx(_brute_auc(counted), abs=1e-12)


def test_auc_per_group_and_laws(spark):
    rng = random.Random(3)
    rows = [(g, round(rng.random(), 3), rng.randint(0, 1)) for g in "abc" for _ in range(60)]
    rows += [("d", 0.4, 1), ("d", 0.2, 1)]
    df = spark.createDataFrame(rows, "g string, score double, actual int")
    got = {r["g"]: r for r in metrics.exact_auc(df, "score", "actual", ["g"], rows_per_range=7).collect()}
    for g in "abc":
        brute = _brute_auc([(s, y) for gg, s, y in rows if gg == g])
        assert got[g]["auc"] == pytest.approx(brute)
    assert got["d"]["auc"] is None and got["d"]["negatives"] == 0
    flipped = metrics.roc_auc(df.withColumn("score", -F.col("score"))).first()["auc"]
    plain = metrics.roc_auc(df).first()["auc"]
    assert flipped == pytest.approx(1 - plain)
    squashed = metrics.roc_auc(df.withColumn("score", F.exp(F.col("score") * 5))).first()["auc"]
    assert squashed == pytest.approx(plain)


def test_auc_empty_input(spark):
    df = spark.createDataFrame([(None, 1)], "score double, actual int")
    assert metrics.roc_auc(df).first().asDict() == {"auc": None, "positives": 0, "negatives": 0}


def test_split_laws(spark, sf001):
    labelled = training.training_set(read_table(spark, sf001, "phone_sales"))
    a = {r.customer_id: r.is_train for r in training.train_test_split(labelled).collect()}
    shuffled = labelled.repartition(7).orderBy(F.rand(1))
    b = {r.customer_id: r.is_train for r in training.train_test_split(shuffled).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert abs(share - 0.8) <= 0.02
    alone = training.train_test_split(labelled.limit(3)).collect()
    assert all(a[r.customer_id] == r.is_train for r in alone)


def test_assemble_keeps_missing_features_as_nan(spark):
    columns = "customer_id long, total_transactions long, total_quantity long, total_spent double, avg_price double, "
    rows = [(1, 1, 2, float("nan"), 4.0, 5, 1), (2, 1, None, None, None, 5, 0)]
    labelled = spark.createDataFrame(rows, columns + "unique_models_purchased long, purchased int")
    found = {r.customer_id: r.features for r in training.features_as_array(training.assemble_features(labelled)).collect()}
    assert found[1][0] == 1.0 and [math.isnan(x) for x in found[1]] == [False, False, True, False, False]
    assert [math.isnan(x) for x in found[2]] == [False, True, True, True, False]


def test_label_edges(spark):
    df = spark.createDataFrame(
        [(1, 50000.0), (2, 50000.01), (3, None), (4, float("nan")), (5, 60000.0), (5, -20000.0)],
        "customer_id long, price double",
    )
    got = {r.customer_id: r.purchased for r in training.spend_label(df).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 0, 5: 0}


def test_cutoff_training_set_edges(spark):
    t0 = dt.datetime(2025, 6, 30, 23, 59, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2025, 7, 1, 0, 0, tzinfo=dt.timezone.utc)
    rows = [
        (1, t0, "m1", 1, 10.0),
        (1, t1, "m2", 1, 60000.0),
        (2, t1, "m1", 1, 90000.0),
        (3, t0, None, None, None),
        (None, t0, "m1", 1, 5.0),
        (4, None, "m1", 1, 5.0),
    ]
    df = spark.createDataFrame(rows, "customer_id long, sold_at timestamp, mobile_model string, units_sold long, price double")
    got = {r.customer_id: r for r in training.training_set_with_cutoff(df, t1).collect()}
    assert set(got) == {1, 3}
    assert got[1].purchased == 1 and got[1].total_transactions == 1 and got[1].unique_models_purchased == 1
    assert got[3].unique_models_purchased == 0 and got[3].total_spent is None and got[3].purchased == 0


def test_retraining_signals_consistent(spark, sf001):
    row = eval_jobs.retraining_signals(spark, sf001).first()
    months = eval_jobs.auc_drop_trigger(spark, sf001).orderBy("period").collect()
    assert row.flagged_periods == sum(m.flagged for m in months)
    with_auc = [m for m in months if m.auc is not None]
    assert row.latest_auc == pytest.approx(with_auc[-1].auc)
    ents = {r.entity: r for r in eval_jobs.new_entity_trigger(spark, sf001).collect()}
    recent = any(m.flagged for m in months[-3:])
    assert row.retrain == (recent or any(e.flagged for e in ents.values()))


def test_best_run_ties_go_to_earlier_run(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("b", "e", "r2", "auc", 0.9, None, t + dt.timedelta(days=1), ""),
        ("a", "e", "r1", "AUC", 0.9, "p", t, ""),
        ("a", "e", "r1", "AUC", 0.9, "p", t, ""),
        ("c", "e", "r3", "AUC", float("nan"), None, t, ""),
        ("d", "e", "r4", "accuracy", 0.99, None, t, ""),
    ]
    df = spark.createDataFrame(rows, "run_id string, experiment string, run_name string, metric string, value double, "
                                     "model_path string, logged_at timestamp, params string")
    got = metrics.best_run_per_experiment(df).first()
    assert (got.run_id, got.runs, got.model_path) == ("a", 2, "p")


def test_label_from_features_equals_joined_spend_label(spark, sf001):
    from salesflow.operators import features
    from tests.helpers import assert_same_bag, spark_rows

    sales = read_table(spark, sf001, "phone_sales")
    feats = features.customer_features(sales)
    joined = training.join_labels(feats, training.spend_label(sales))
    assert_same_bag(spark_rows(training.label_features(feats)), spark_rows(joined))
