"""Training-data jobs for the purchase-propensity model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators import monitoring, training
from salesflow.sources.tables import read_table


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phone_sales")


def spend_label(spark: SparkSession, data_dir: str, threshold: float = 50000) -> DataFrame:
    """Buyer label per customer from total spend."""
    return training.spend_label(_sales(spark, data_dir), threshold=threshold)


def training_set(spark: SparkSession, data_dir: str, threshold: float = 50000) -> DataFrame:
    """Customer features with the spend label, one row per known customer."""
    return training.training_set(_sales(spark, data_dir), threshold=threshold)


def label_distribution(spark: SparkSession, data_dir: str, threshold: float = 50000) -> DataFrame:
    """Rows and share per class of the training set."""
    return training.label_distribution(training.training_set(_sales(spark, data_dir), threshold=threshold))


def train_test_split(
    spark: SparkSession, data_dir: str, train: float = 0.8, seed: int = 42, threshold: float = 50000
) -> DataFrame:
    """Reproducible 80/20 split of the labelled customers."""
    labelled = training.training_set(_sales(spark, data_dir), threshold=threshold)
    return training.train_test_split(labelled, train=train, seed=seed).select("customer_id", "is_train")


def assemble_features(spark: SparkSession, data_dir: str, threshold: float = 50000) -> DataFrame:
    """The five features of each labelled customer as one numeric vector; a missing feature is NaN."""
    labelled = training.training_set(_sales(spark, data_dir), threshold=threshold)
    assembled = training.assemble_features(labelled)
    return training.features_as_array(assembled).select("customer_id", "features", "purchased")


def propensity_training_set_cutoff(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = monitoring.DEFAULT_CUTOFF,
    threshold: float = 50000,
) -> DataFrame:
    """Leak-free training set: features before the cutoff, label after it."""
    return training.training_set_with_cutoff(_sales(spark, data_dir), cutoff, threshold)
