"""Exact de-duplication by sorting normalised content.

Two texts are equal when they are identical after deleting all ASCII white
space. The normalised texts are range-partitioned by splitters that Spark
samples (from the first characters only, so that splitters stay short), sorted
externally within each range, and compared in full with their neighbours, so equal
texts form one run. Each text is sorted together with a
small salt taken from its id: a text that a third of all rows share is then
spread over ``salts`` runs in different ranges instead of one task. A run
leaves the sort as a single short row, and runs are joined by their digest.

Edge cases: a NULL text counts as empty, and all empty texts are equal. Rows
with a NULL id rank after all others. Rows that repeat an id are members of
their group each, and of rows equal in id and text one stays. An empty table
gives an empty result. Only ``doc_id`` and ``text`` are read; other columns
may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.text import WHITE_SPACE, ids_and_texts, whole_text
from salesflow.session import checkpointed

SALTS = 64
SPLITTER_CHARS = 48


def normalised(text: Column) -> Column:
    """The text without any ASCII white space."""
    return F.regexp_replace(text, WHITE_SPACE, "")


def digest(content: Column) -> Column:
    """SHA-256 in hex; declared as never NULL, so that joins on it need no extra pass over the texts."""
    return F.coalesce(F.sha2(content, 256), F.lit(""))


def equal_text_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` and ``group_size``.

    The row that stays has the most code points in its original text, then
    the smallest id.
    """
    rows = ids_and_texts(docs).select(
        normalised(F.col("text")).alias("content"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
        F.struct((-F.length("text")).alias("order"), F.col("doc_id").isNull().alias("no_id"), "doc_id").alias("best"),
    )
    runs = (
        rows.withColumn("head", F.substring("content", 1, SPLITTER_CHARS))
        .repartitionByRange("head", "salt")
        .groupBy("head", "salt", "content")
        .agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("members"))
        .select(digest(F.col("content")).alias("text_sha256"), "best", "members")
    )
    groups = runs.groupBy("text_sha256").agg(F.min("best").alias("best"), F.sum("members").alias("group_size"))
    return groups.select("text_sha256", F.col("best.doc_id").alias("keep_id"), "group_size")


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document: its group, the row that stays and whether it is that row."""
    members = ids_and_texts(docs).select("doc_id", digest(normalised(F.col("text"))).alias("text_sha256"))
    groups = checkpointed(equal_text_groups(docs))  # with both sides plain tables, a hot digest's rows can be split
    return members.join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    packed = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").alias("id"),
        digest(normalised(whole_text())).alias("digest"),
    )
    kept = equal_text_groups(docs).select(F.col("keep_id").alias("id"), F.col("text_sha256").alias("digest"))
    same = packed["id"].eqNullSafe(kept["id"]) & (packed["digest"] == kept["digest"])
    first = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
    return packed.join(kept, same, "left_semi").withColumn("nth", first).where("nth = 1").select("row.*")
