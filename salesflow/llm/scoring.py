"""Language-model scores of documents.

Two scores come from the training part of the corpus. The base score is that of
single words with add-one smoothing, exact for every word. The model score is
the probability of the whole text under context-tree weighting over bytes (see
``byte_model``).

One pass counts the words of the training documents, and each byte with the bytes before it. The
most frequent words, at most ``COMMON_WORDS`` of them, are sent to every task together with the scores of
the most frequent bytes in their contexts, at most ``COMMON_BYTES``. All other words and bytes of a
document are looked up by joins, so no count is left out.

Edge cases: a NULL text counts as empty; an empty text has one token, its end.
Repeated rows count each and are scored each. Without training documents every
count is 0. An empty table gives an empty result. Only ``doc_id`` and ``text``
are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.byte_model import DEPTH, byte_keys, byte_scores
from salesflow.llm.text import blocks_of_words
from salesflow.session import checkpointed

COMMON_WORDS = 1 << 20
COMMON_BYTES = 1 << 21
END_OF_TEXT = -1205034819632174695  # XXH64 of no bytes: no word can have it
WORDS, BYTES = 0, 1
TEXTS_AT_ONCE = 1_000_000
COUNTS_AT_ONCE = 1 << 21
GAP = bytes(DEPTH)


def _byte_blocks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as byte keys, with the first and last key of each; a text ends with one zero byte."""

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(part) for part in parts])
        firsts = np.cumsum(lengths + DEPTH) - lengths - DEPTH
        return byte_keys(np.frombuffer(GAP + GAP.join(parts) + GAP, dtype=np.uint8)), firsts, firsts + lengths

    parts, held = [], 0
    for text in texts:
        parts.append(text.encode("utf-8", "surrogatepass"))
        held += len(parts[-1])
        if held >= TEXTS_AT_ONCE:
            yield block()
            parts, held = [], 0
    if parts:
        yield block()


def _scored_keys(texts: pd.Series) -> Iterator[np.ndarray]:
    """Keys of all bytes and ends of the texts, without the zeros that only lead up to the next text."""
    for keys, firsts, lasts in _byte_blocks(texts):
        steps = np.zeros(len(keys) + 1, dtype=np.int8)
        steps[firsts] += 1
        steps[lasts + 1] -= 1
        yield keys[np.cumsum(steps[:-1], dtype=np.int8) > 0]


def _added_up(tables: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    key, row = np.unique(np.concatenate([key for key, _ in tables]), return_inverse=True)
    return key, np.bincount(row, np.concatenate([n for _, n in tables]), len(key)).astype(np.int64)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    table = lambda kind, key, n: pd.DataFrame({"kind": np.int8(kind), "key": key, "n": n})
    found, held = [], 0
    for batch in batches:
        learned = batch["text"][~batch["held_out"]]
        for block in blocks_of_words(learned, fold_case=True):
            key, n = np.unique(block.hashes, return_counts=True)
            yield table(WORDS, key.view(np.int64), n)
            yield table(WORDS, np.array([END_OF_TEXT]), np.array([block.documents]))
        for texts, weight in ((learned, 1), (batch["text"][batch["held_out"]], 0)):
            for keys in _scored_keys(texts):
                key, n = np.unique(keys, return_counts=True)
                found.append((key, n * weight))
                held += len(key)
                if held > COUNTS_AT_ONCE:
                    found = [_added_up(found)]
                    held = len(found[0][0])
                    if held > COUNTS_AT_ONCE // 2:
                        yield table(BYTES, *found[0])
                        found, held = [], 0
    if found:
        yield table(BYTES, *_added_up(found))


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Counts over the texts that are not ``held_out``: ``kind``, ``key`` (word hash or byte key) and ``n``.

    Byte keys that only held-out texts have are there too, with a count of 0.
    """
    counted = docs.select("text", "held_out").mapInPandas(_counts, "kind byte, key long, n long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int, value: str = "n") -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the most frequent rows, at most ``most``, by key; equal counts are in or out together."""
    at_least, held = None, 0
    for n, rows in counts.groupBy("n").agg(F.count(F.lit(1))).orderBy(F.col("n").desc()).toLocalIterator():
        held += rows
        if held > most:
            break
        at_least = n
    if at_least is None:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    found = counts.where(F.col("n") >= at_least).select("key", F.col(value).alias("value")).toArrow()
    key, values = found["key"].to_numpy(), found["value"].to_numpy()
    order = np.argsort(key)
    return key[order], values[order]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which of them are there."""
    at = np.searchsorted(keys, wanted)
    return at, np.append(keys, 0)[at] == np.where(at < len(keys), wanted, 1)


def score_documents(docs: DataFrame, held_out: Column, common_bytes: int = COMMON_BYTES) -> DataFrame:
    """One row per document with its token counts, base score and model score.

    ``held_out`` is a condition on ``docs``; the rows for which it is not true are learned from.
    ``common_bytes`` is the number of byte scores sent to every task; it doesn't change the scores.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    counts = checkpointed(corpus_counts(texts))
    words = counts.where(F.col("kind") == WORDS)
    is_end = F.col("key") == END_OF_TEXT
    total, distinct, ends = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum(F.when(is_end, F.col("n"))), F.lit(0))
    ).first()
    common = _most_frequent(words, COMMON_WORDS)
    byte_table = checkpointed(byte_scores(counts.where(F.col("kind") == BYTES)))
    shared = spark.sparkContext.broadcast((*common, *_most_frequent(byte_table, common_bytes, "score")))
    smoothed = float(total + distinct + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, n, byte_names, byte_logs = shared.value
        byte_logs = np.append(byte_logs, 0)
        logs = np.log10((np.append(n, 0) + 1) / smoothed)
        for batch in batches:
            rows = []
            for block in blocks_of_words(batch["text"], fold_case=True):
                hashes = block.hashes.view(np.int64)
                at, known = _find(keys, hashes)
                sums = np.concatenate([[0.0], np.cumsum(np.where(known, logs[at], 0.0))])
                found = np.concatenate([[0], np.cumsum(known)])
                for a, b in zip(block.firsts[:-1], block.firsts[1:]):
                    rows.append((b - a + 1, found[b] - found[a], sums[b] - sums[a], hashes[a:b][~known[a:b]]))
            result = pd.DataFrame(rows, columns=["n_tokens", "n_common", "common_score", "rare"])
            near, far = [], []
            for wanted, firsts, lasts in _byte_blocks(batch["text"]):
                different, row = np.unique(wanted, return_inverse=True)
                at, known = _find(byte_names, different)
                sums = np.concatenate([[0.0], np.cumsum(np.where(known, byte_logs[at], 0.0)[row])])
                near.append(sums[lasts + 1] - sums[firsts])
                missing = np.flatnonzero(~known[row])
                ends = np.searchsorted(missing, lasts, "right")
                far += [wanted[missing[a:b]] for a, b in zip(np.searchsorted(missing, firsts), ends)]
            result["near_score"] = np.concatenate(near) if near else []
            result["far"] = far
            yield result.assign(doc_id=batch["doc_id"].to_numpy(), held_out=batch["held_out"].to_numpy())

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_common long, common_score double, rare array<long>, "
        "near_score double, far array<long>"
    )
    scored = checkpointed(texts.mapInPandas(score, schema)).withColumn("nth", F.monotonically_increasing_id())
    count = F.coalesce("n", F.lit(0))
    rare_words = scored.select("nth", F.explode("rare").alias("key")).join(words.select("key", "n"), "key", "left").select(
        "nth", F.log10((count + 1) / smoothed).alias("rare_score"), (count > 0).cast("long").alias("n_rare"), F.lit(0.0).alias("far_score")
    )
    far_bytes = scored.select("nth", F.explode("far").alias("key")).join(byte_table.select("key", "score"), "key").select(
        "nth", F.lit(0.0), F.lit(0).cast("long"), F.col("score").cast("double")
    )
    sums = [F.sum(c).alias(c) for c in ("rare_score", "n_rare", "far_score")]
    looked_up = rare_words.union(far_bytes).groupBy("nth").agg(*sums)
    return scored.join(looked_up, "nth", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) + math.log10((ends + 1) / smoothed)).alias("base_score"),
        (F.col("near_score") + F.coalesce("far_score", F.lit(0.0))).alias("score"),
    )
