"""Typed shopper names matched to the register, up to two typing errors apart.

Names within two errors of each other share a form with at most two letters left out. Both sides
therefore meet on such forms and not pair by pair, and no match is missed. Each
different name is looked up once, however many entries or shoppers have it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.conformance import model_key

MOST_ERRORS = 2


@F.pandas_udf(T.StringType())
def one_unicode_form(text: pd.Series) -> pd.Series:
    """Composed and decomposed letters, and compatible variants of them, as one form (NFKC)."""
    return text.map(lambda t: unicodedata.normalize("NFKC", t), na_action="ignore")


def folded_names(df: DataFrame, column: str) -> DataFrame:
    """Different names of ``column`` with their folded form: typed, name. Blank names are left out."""
    names = df.select(F.col(column).alias("typed")).where("typed IS NOT NULL").distinct()
    return names.withColumn("form", one_unicode_form("typed")).select("typed", model_key("form").alias("name")).where("name != ''")


def _without_each_letter(name: Column) -> Column:
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def shortened(name: str) -> Column:
    """All forms of a name with up to two letters left out."""
    one = _without_each_letter(F.col(name))
    return F.array_distinct(F.concat(F.array(name), one, F.flatten(F.transform(one, _without_each_letter))))


def match_shopper_names(entries: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per entry: distance of the nearest registered name, shoppers at that distance, and the shopper if only one.

    Names further than two errors away don't match; ``distance`` and ``shopper_id`` are then NULL and ``candidates`` 0.
    """
    registered = (
        shoppers.join(folded_names(shoppers, "full_name"), F.col("full_name") == F.col("typed"))
        .groupBy("name")
        .agg(F.count_distinct("shopper_id").alias("shoppers"), F.min("shopper_id").alias("first_id"))
    )
    typed = folded_names(entries, "shopper_name")
    left = typed.select("name").distinct().select("name", F.explode(shortened("name")).alias("form"))
    right = registered.select(F.col("name").alias("known"), "shoppers", "first_id")
    right = right.select("*", F.explode(shortened("known")).alias("form"))
    pairs = left.join(right, "form").groupBy("name", "known", "shoppers", "first_id").agg(F.lit(1))
    near = pairs.withColumn("distance", F.levenshtein("name", "known", MOST_ERRORS)).where("distance >= 0")
    per_distance = near.groupBy("name", "distance").agg(F.sum("shoppers").alias("candidates"), F.min("first_id").alias("first_id"))
    nearest = per_distance.groupBy("name").agg(F.min(F.struct("distance", "candidates", "first_id")).alias("nearest"))
    found = typed.join(nearest, "name").select("typed", "nearest.*")
    return entries.join(found, F.col("shopper_name") == F.col("typed"), "left").select(
        "entry_id",
        F.col("distance").cast("int").alias("distance"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("first_id")).alias("shopper_id"),
    )
