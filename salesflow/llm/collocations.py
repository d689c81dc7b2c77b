"""Collocations: phrases of two or three words that occur together far more often than apart.

Most phrases of a corpus are rare, so their text is never built:

1. Each task hashes every run of one to three words by differences of a prefix
   polynomial (Rabin-Karp) and counts the fingerprints of its own texts. A shuffle adds
   the counts up, and fingerprints seen at least ``least`` times remain.
2. A filter of the frequent fingerprints goes to the tasks, which read the texts again
   and write out the words only where it lets a phrase pass. Those phrases are counted
   by their words, so neither fingerprints that collide nor a filter that lets too much
   pass changes a count.
3. Phrases are scored against their parts, all of which are frequent too.

The filter has 16 bits per frequent fingerprint, and at most ``2**MOST_FILTER_BITS``.
Beyond that it lets more rare phrases pass; they then fail the exact count.

Words are lower-cased in A to Z only. Phrases end at ``. , ; : ! ?`` and at line ends.

Edge cases: a NULL text counts as empty, and a NULL language as ``und``. Repeated rows
count each time. Phrases with equal scores are ranked by count, then by their text. An
empty table gives an empty result. Only ``text`` and ``lang`` are read. Counts may
reach 10^13; scores are exact up to there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.text import whole_text
from salesflow.session import checkpointed

LONGEST = 3
BLOCK_WORDS = 4_000_000
MOST_FILTER_BITS = 31
SLICE_BITS = 22
SPREAD = 64

#: A byte that UTF-8 never uses stands for the end of a piece.
BREAK = b"\xff"
PIECES = bytes(0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in range(256))

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
MIX = np.uint64(0xD6E8FEB86659FD93)


class Block(NamedTuple):
    """Words of one language as numbers; 0 is the end of a piece."""

    lang: str
    words: list[bytes]
    codes: np.ndarray


def word_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[Block]:
    """The words of each language in blocks of whole documents, about ``BLOCK_WORDS`` words in all."""

    def closed() -> Iterator[Block]:
        for lang, (numbers, parts) in held.items():
            yield Block(lang, list(numbers), np.concatenate(parts))

    held, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if lang not in held:
                numbers = defaultdict(count().__next__)
                held[lang] = (numbers, [np.array([numbers[BREAK]], dtype=np.int32)])
            numbers, parts = held[lang]
            pieces = text.encode("utf-8", "surrogatepass").lower().translate(PIECES)
            words = pieces.replace(BREAK, b" \xff ").split()
            words.append(BREAK)
            parts.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words)))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield from closed()
                held, size = {}, 0
    yield from closed()


def fingerprints(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each phrase length, where its phrases start in the block and their 48-bit fingerprints."""
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(map(digest, block.words), dtype=np.uint64, count=len(block.words))[block.codes]
    size = len(hashes)
    powers = np.cumprod(np.full(size, BASE, dtype=np.uint64))
    back = np.cumprod(np.full(size, INVERSE, dtype=np.uint64))
    prefix = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers)])
    language = np.uint64(digest(block.lang.encode("utf-8", "surrogatepass")))
    unbroken = word = block.codes > 0
    for length in range(1, LONGEST + 1):
        if length > 1:
            unbroken = unbroken[:-1] & word[length - 1 :]
        starts = np.flatnonzero(unbroken)
        runs = (prefix[starts + length] - prefix[starts]) * back[starts]
        yield starts, ((runs ^ language) * MIX) >> np.uint64(16)


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in word_blocks(batches):
        found, n = np.unique(np.concatenate([prints for _, prints in fingerprints(block)]), return_counts=True)
        for at in range(0, len(found), 1_000_000):
            yield pd.DataFrame({"fingerprint": found[at : at + 1_000_000].view(np.int64), "n": n[at : at + 1_000_000]})


def _cells(prints: np.ndarray, bits: int) -> np.ndarray:
    return prints >> np.uint64(48 - bits)


def fingerprint_filter(frequent: DataFrame) -> tuple[int, bytes]:
    """Number of address bits of a filter, and its cells: one bit each, set where a fingerprint falls."""
    wanted = 16 * max(1, frequent.count())
    bits = min(MOST_FILTER_BITS, max(SLICE_BITS, wanted.bit_length()))

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {}
        for batch in batches:
            cells = _cells(batch["fingerprint"].to_numpy().view(np.uint64), bits).astype(np.int64)
            for nth in np.unique(cells >> SLICE_BITS).tolist():
                part = held.setdefault(nth, np.zeros(2**SLICE_BITS, dtype=bool))
                part[cells[cells >> SLICE_BITS == nth] & (2**SLICE_BITS - 1)] = True
        for nth, part in held.items():
            yield pd.DataFrame({"slice": [nth], "cells": [np.packbits(part).tobytes()]})

    nth = F.shiftright("fingerprint", 48 - bits + SLICE_BITS)
    made = frequent.repartition(2 ** (bits - SLICE_BITS), nth).mapInPandas(slices, "slice long, cells binary")
    held = {r["slice"]: r["cells"] for r in made.collect()}  # at most 2**MOST_FILTER_BITS bits in all
    return bits, b"".join(held.get(i, bytes(2**SLICE_BITS // 8)) for i in range(2 ** (bits - SLICE_BITS)))


def _distinct_phrases(columns: list[np.ndarray], n_words: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of word numbers, column by column, and how often each occurs."""
    bits = max(1, n_words.bit_length())
    if bits * len(columns) > 63:
        rows, n = np.unique(np.stack(columns, axis=1), axis=0, return_counts=True)
        return list(rows.T), n
    packed = columns[0].astype(np.int64)
    for column in columns[1:]:
        packed = packed << bits | column
    packed, n = np.unique(packed, return_counts=True)
    shifts = range(bits * (len(columns) - 1), -1, -bits)
    return [packed >> shift & (1 << bits) - 1 for shift in shifts], n


def _phrases_that_pass(filter_of) -> callable:
    """Task that writes out the phrases let through, and the number of words as the phrase of no words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, packed = filter_of.value
        cells = np.frombuffer(packed, dtype=np.uint8)
        for block in word_blocks(batches):
            total = int((block.codes > 0).sum())
            yield pd.DataFrame({"lang": [block.lang], "words": [0], "phrase": [""], "n": [total]})
            names = [w.decode("utf-8", "replace") for w in block.words]
            for length, (starts, prints) in enumerate(fingerprints(block), 1):
                cell = _cells(prints, bits)
                passes = cells[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7))).astype(np.uint8) & 1
                starts = starts[passes == 1]
                found, n = _distinct_phrases([block.codes[starts + k] for k in range(length)], len(names))
                for at in range(0, len(n), 200_000):
                    part = [[names[i] for i in column[at : at + 200_000].tolist()] for column in found]
                    phrases = part[0] if length == 1 else list(map(" ".join, zip(*part)))
                    yield pd.DataFrame({"lang": block.lang, "words": length, "phrase": phrases, "n": n[at : at + 200_000]})

    return run


def frequent_phrases(docs: DataFrame, least: int = 10) -> DataFrame:
    """Exact counts of all phrases of one to three words that occur at least ``least`` times in a language.

    Columns: lang, words, phrase, n. The phrase of no words has the number of all words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), whole_text().alias("text"))
    partial = texts.mapInPandas(_partial_counts, "fingerprint long, n long")
    # Tasks have already combined what they share, so rows go straight to their group.
    counted = partial.repartition("fingerprint").groupBy("fingerprint").agg(F.sum("n").alias("n"))
    frequent = checkpointed(counted.where(F.col("n") >= least).select("fingerprint"))
    passing = _phrases_that_pass(spark.sparkContext.broadcast(fingerprint_filter(frequent)))
    phrases = texts.mapInPandas(passing, "lang string, words int, phrase string, n long")
    exact = phrases.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return exact.where((F.col("n") >= least) | (F.col("words") == 0))


def mine_collocations(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` most cohesive phrases of each language.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r``
    times; its score is ``floor(1000000 * a * a / (l * r))`` for the cut that gives the
    least. A phrase is left out when a longer frequent one has ``covered`` percent of
    its occurrences or more.

    Columns: lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    counts = checkpointed(frequent_phrases(docs, least))
    candidates = counts.where("words >= 2").select("lang", "words", "phrase", F.col("n").alias("a"))
    cut = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cut = cut.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    part = lambda name, n: counts.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cut = cut.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    exact = lambda c: f"CAST({c} AS DECIMAL(13, 0))"
    score = F.expr(f"CAST(1000000 AS DECIMAL(7, 0)) * ({exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = cut.groupBy("lang", "phrase", "a").agg(weakest.alias("cut")).select("lang", "phrase", "a", "cut.*")

    inner = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
    longer = (
        candidates.where("words = 3")
        .select("lang", F.explode(inner).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    left = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))
    )
    # One language may hold most phrases: each of its parts keeps its own best before they meet.
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).orderBy(*best)
    finalists = left.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= top)
    ranked = finalists.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
