"""Evaluation and monitoring jobs over logged predictions, tracked runs and sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators import metrics, monitoring
from salesflow.sources.tables import read_table


def roc_auc(spark: SparkSession, data_dir: str, score: str = "score", label: str = "actual") -> DataFrame:
    """Exact AUC of logged prediction scores against observed labels."""
    return metrics.roc_auc(read_table(spark, data_dir, "prediction_log"), score, label)


def auc_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC, class counts and mean score per served model version."""
    return metrics.auc_by_model_version(read_table(spark, data_dir, "prediction_log"))


def auc_drop_trigger(
    spark: SparkSession, data_dir: str, baseline: float = 0.80, max_drop: float = 0.05
) -> DataFrame:
    """Monthly AUC of logged predictions with months below the baseline flagged."""
    return metrics.auc_drop_trigger(read_table(spark, data_dir, "prediction_log"), baseline, max_drop)


def top_buyers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k shoppers with the highest latest propensity score."""
    return metrics.top_buyers(read_table(spark, data_dir, "prediction_log"), k)


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard: the best-AUC tracked run per experiment."""
    return metrics.best_run_per_experiment(read_table(spark, data_dir, "model_runs"))


def new_entity_trigger(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = monitoring.DEFAULT_CUTOFF,
    max_share: float = 0.2,
) -> DataFrame:
    """Share of customers and products since the cutoff that are new."""
    return monitoring.new_entity_trigger(read_table(spark, data_dir, "phone_sales"), cutoff, max_share)


def retraining_signals(
    spark: SparkSession,
    data_dir: str,
    baseline: float = 0.80,
    max_drop: float = 0.05,
    cutoff: dt.datetime = monitoring.DEFAULT_CUTOFF,
    max_share: float = 0.2,
) -> DataFrame:
    """One retraining decision from the AUC-drop and new-entity signals."""
    by_month = metrics.auc_drop_trigger(read_table(spark, data_dir, "prediction_log"), baseline, max_drop)
    new = monitoring.new_entity_trigger(read_table(spark, data_dir, "phone_sales"), cutoff, max_share)
    return monitoring.retraining_signals(by_month, new)
