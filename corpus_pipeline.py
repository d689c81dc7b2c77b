"""Preparation of a text corpus for language-model training, in five stages.

    documents -> good documents -> no exact copies -> no near copies -> mixed by source -> piece ids

Each stage is a function of (session, its input, data folder) that returns a
DataFrame; ``run`` writes each result as Parquet to the session's shared folder and
gives what it reads back to the next stage, so a later failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.llm import exact_dedup, jobs, mixing, pieces, quality, simhash
from salesflow.session import fresh_folder


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules, weighed against each other, do not reject."""
    return quality.keep_good_documents(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as a mixture of the sources by weight takes them."""
    return mixing.draw_mixture(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, checked by decoding them."""
    return pieces.encode_documents(docs, jobs.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mixing", mixed_sources),
    ("piece encoding", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir`` and return the last one's result."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
