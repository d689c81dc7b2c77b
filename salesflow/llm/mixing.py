"""Mixing sources to target weights.

Each source gets a share of the mixture by weight, up to ``MAX_EPOCHS`` times
its own size; what a capped source cannot take is shared again among the
others by weight. Within a source, whole epochs come first. The rest of the
budget goes to documents in the order of Efraimidis-Spirakis keys, that is,
exponential variates divided by the document's quality weight, smallest first.
The last document that fits only partly supplies as many words as are missing.

The running total of words in key order is a prefix sum in two levels: key
ranges within each source are summed first, so a source that holds most of the
rows is worked on by many tasks. Keys come from a hash of id, source and text, so reruns agree.

Edge cases: a NULL text has no words and takes none; a NULL source is a source
of its own and comes last; different documents under one id, or without one, are drawn each
by itself; repeated rows count each and are drawn alike; an empty table gives an empty result. The result has one row per source
name or document, so other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.text import whole_text, word_count
from salesflow.session import checkpointed

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
KEY_RANGES = 4096


def quality_weight(text: Column) -> Column:
    """Weight of a document within its source: 1 for clean prose, less with more symbol characters."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]"))
    return F.lit(1.0) / (1 + 20.0 * symbols / F.greatest(F.length(text), F.lit(1)))


def document_key() -> Column:
    """Tells documents apart that share an id or have none."""
    return F.xxhash64(F.col("doc_id"), F.col("source").isNull(), F.col("source"), whole_text())


def sampling_key(document: Column, weight: Column, seed: int) -> Column:
    """Exponential variate with rate ``weight``, fixed by the document's key and the seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(document, F.lit(seed)), 11) + 0.5) / float(2**53)
    return -F.log(uniform) / weight


def source_targets(sized: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source, from rows of ``source`` and ``size``.

    The level at which weighted shares fill the whole budget is found in closed
    form: with sources in the order in which they reach their caps, it is the
    highest of the levels that remain after capping each leading run. This works
    on one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = totals.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    cap = F.col("source_size") * float(max_epochs)
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    free = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    levels = ranked.withColumn("level", free / F.sum("weight").over(after))
    target = F.least(cap, F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def mixture_plan(docs: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """One row per document with ``taken``, the words that the mixture takes from it, repeats counted."""
    drawn = docs.select(
        "doc_id",
        "source",
        document_key().alias("document"),
        word_count().alias("size"),
        sampling_key(document_key(), quality_weight(whole_text()), seed).alias("sampling_key"),
    )
    sized = checkpointed(drawn.withColumn("key_range", F.floor(F.exp(-F.col("sampling_key")) * KEY_RANGES)))
    targets = source_targets(sized, weights, max_epochs)
    by_range = Window.partitionBy("source").orderBy(F.col("key_range").desc())
    ranges = (
        sized.groupBy("source", "key_range")
        .agg(F.sum("size").alias("range_size"))
        .withColumn("words_before", F.sum("range_size").over(by_range) - F.col("range_size"))
        .drop("range_size")
    )
    named = targets.withColumnRenamed("source", "name")
    offsets = ranges.join(named, ranges["source"].eqNullSafe(named["name"])).drop("name")
    offsets = offsets.withColumnsRenamed({"source": "name", "key_range": "nth_range"})
    placed = sized.join(
        offsets, sized["source"].eqNullSafe(offsets["name"]) & (sized["key_range"] == offsets["nth_range"])
    )
    in_order = Window.partitionBy("source", "key_range").orderBy("sampling_key", "doc_id")
    running = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - (F.col("words_before") + running - F.col("size"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (epochs * F.col("size") + part).cast("long").alias("taken"),
        "source",
        "sampling_key",
        "document",
    )


def draw_mixture(docs: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """The mixed documents: each row as often as the mixture takes it, columns unchanged.

    Documents are drawn whole: the one that the budget cuts stays when at
    least half of it fits. Documents without words are not drawn.
    """
    plan = mixture_plan(docs, weights, max_epochs, seed).where("taken > 0")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    copies = plan.groupBy(F.col("doc_id").alias("id"), F.col("document").alias("key")).agg(F.max(times).alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("document"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("document") == F.col("key"))
    drawn = rows.join(copies.where("copies > 0"), same)
    return drawn.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
