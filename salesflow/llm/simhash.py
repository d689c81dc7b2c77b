"""Near-duplicate detection with SimHash fingerprints.

A text's fingerprint has 64 bits; a bit is set when more than half of the
text's word shingles have it set in their hash. Documents whose fingerprints
differ in few bits are linked, and linked documents form one component.

Search. A fingerprint is embedded as 32 counts, the set bits of each two-bit
segment. The Manhattan distance of two embeddings never exceeds the number of
differing bits, so it is a lower bound to search by. Of two embeddings within
distance 3, one half (16 counts) is within distance 1. The halves are the cells
of a grid; a fingerprint is joined with its own cell and the cells one step
away, and every candidate is verified on all 64 bits in the join itself.

Only distinct fingerprints are searched, so copies, however many, count as one
row. A fingerprint has at most 43,744 others within 3 bits, so the links grow
with the number of distinct fingerprints and not with its square. Components are
found by repeatedly pointing fingerprints at the smallest one that they can see.

Edge cases: a NULL text counts as empty; all texts without words share the
fingerprint 0. Rows with NULL ids are linked like others and get the smallest
id of their component. Rows that repeat an id are reported each. An empty table
gives an empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.text import ids_and_texts, whole_text
from salesflow.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
ODD_BITS = 0x55555555


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text, as an unsigned 64-bit integer."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for block in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *others: Column) -> DataFrame:
    """``doc_id``, its fingerprint as a signed long and ``others``, one row per row of ``docs``."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return ids_and_texts(docs).select("doc_id", simhash("text").alias("fingerprint"), *others)


def _segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment of a 32-bit half, in two bits each."""
    return bits.bitwiseAND(ODD_BITS) + F.shiftrightunsigned(bits, 1).bitwiseAND(ODD_BITS)


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` (3 or fewer) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid is complete for at most 3 differing bits")
    low, high = F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32)
    halves = F.array(_segment_counts(low), _segment_counts(high))
    cells = prints.select("fingerprint", F.posexplode(halves).alias("half", "cell"))
    # Cells one step apart hold an odd and an even number of set bits: letting the even ones look around finds each pair once.
    field = lambda cell, i: F.shiftrightunsigned(cell, 2 * i).bitwiseAND(3)
    steps = [
        F.when(bound(field(F.col("cell"), i)), F.col("cell") + sign * 4**i)
        for i in range(16)
        for sign, bound in ((1, lambda x: x < 2), (-1, lambda x: x > 0))
    ]
    is_even = F.bit_count(F.col("cell").bitwiseAND(ODD_BITS)) % 2 == 0
    around = F.when(is_even, F.array_compact(F.array(*steps))).otherwise(F.array().cast("array<bigint>"))
    visits = cells.select(
        F.col("fingerprint").alias("visitor"),
        "half",
        F.col("cell").alias("own"),
        F.explode(F.concat(F.array("cell"), around)).alias("cell"),
    )
    found = visits.join(cells, ["half", "cell"]).where(
        (F.bit_count(F.col("visitor").bitwiseXOR(F.col("fingerprint"))) <= max_bits)
        & ((F.col("own") != F.col("cell")) | (F.col("visitor") < F.col("fingerprint")))
    )
    return found.select(
        F.least("visitor", "fingerprint").alias("a"), F.greatest("visitor", "fingerprint").alias("b")
    ).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its connected component, for every node of ``edges`` (a, b).

    In turns, the larger and then the smaller neighbours of each node are
    pointed at the smallest node among them; after a number of rounds that grows
    with the logarithm of the largest component, only stars are left. Each round
    is checkpointed, so a lost executor costs one round at most.
    """

    def turn(links: DataFrame, larger: bool) -> DataFrame:
        both = links.union(links.select("b", "a")).toDF("u", "v")
        seen = both if larger else both.where("v < u")
        low = seen.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = seen.where("v > u") if larger else seen
        linked = moved.join(low, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
        if not larger:
            linked = linked.union(low.select(F.col("m").alias("a"), F.col("u").alias("b")))
        return linked.where("a <> b").distinct()

    def state(links: DataFrame):
        return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = checkpointed(edges.select("a", "b"))
    before, now = None, state(links)
    while now != before and now[0]:
        links = checkpointed(turn(turn(links, larger=True), larger=False))
        before, now = now, state(links)
    roots = links.groupBy("b").agg(F.min("a").alias("root")).select(F.col("b").alias("node"), "root")
    return roots.union(links.select("a", "a").distinct().toDF("node", "root"))


def _rooted(marked: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Each distinct fingerprint with the ``root`` of its component and the smallest ``first`` of its rows."""
    prints = marked.groupBy("fingerprint").agg(F.min(first).alias("first"))
    roots = components(near_pairs(prints, max_bits))
    return prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        F.coalesce("root", "fingerprint").alias("root"), "fingerprint", "first"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id linked to it."""
    marked = checkpointed(fingerprints(docs, shingle_words))
    rooted = _rooted(marked, F.col("doc_id"), max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each component, columns unchanged.

    The row with the smallest id stays; rows without an id come last, and those of
    equal id are ordered by fingerprint and text. Ids may repeat or be missing: a row
    is found again by a digest of its id and text together.
    """
    digest = lambda doc_id, text: F.sha2(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(" "), text), 256)
    marked = checkpointed(fingerprints(docs, shingle_words, digest(F.col("doc_id"), F.col("text")).alias("digest")))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint", "digest")
    kept = _rooted(marked, place, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.digest")
    rows = docs.select(F.struct("*").alias("row"), digest(F.col("doc_id").cast("long"), whole_text()).alias("digest"))
    # Rows equal in id and text are thinned out before they are dealt by digest, so many of them do not meet in one task.
    nth = F.row_number().over(Window.partitionBy("digest").orderBy("digest"))
    single = rows.withColumn("nth", nth).where("nth = 1")
    return single.join(kept, "digest", "left_semi").select("row.*")
