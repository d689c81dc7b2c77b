"""Corpus jobs: each takes a session and a data folder and reports on the whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import (
    collocations, exact_dedup, language, mixing, personal, pieces, quality, scoring, secrets, simhash, substrings, token_files,
)
from salesflow.session import checkpointed, fresh_folder
from salesflow.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return read_table(spark, data_dir, "documents")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mixture takes from each document, sources weighted 5, 2, 1 in turn."""
    return mixing.mixture_plan(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    return simhash.near_duplicate_groups(documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document."""
    return secrets.scan_secrets(documents(spark, data_dir))


def piece_encoding(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of each document, with a check that they decode to its text."""
    return pieces.encode_documents(documents(spark, data_dir), model_path or tokenizer_file("piece_bpe_32k.model"))


def token_file_report(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files and report what the files hold."""
    folder = fresh_folder(spark, "token-files")
    token_files.write_token_files(
        documents(spark, data_dir), folder, tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    )
    return token_files.read_token_files(spark, folder, with_ids=False)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of each document, and the one that stays."""
    return exact_dedup.duplicate_report(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled ones."""
    return language.identify_languages(documents(spark, data_dir), in_fold(5, 0))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages found earlier in the corpus."""
    found = substrings.remove_repeated_passages(documents(spark, data_dir))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of each document, learned from six sevenths of them."""
    return scoring.score_documents(documents(spark, data_dir), in_fold(7, 2))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it stays."""
    return quality.quality_report(documents(spark, data_dir), checkpointed)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most cohesive phrases of two or three words in each language."""
    return collocations.mine_collocations(documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return personal.scan_personal_data(documents(spark, data_dir))
