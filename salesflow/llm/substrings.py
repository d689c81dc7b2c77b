"""Removal of passages that occurred earlier in the corpus.

Every run of ``WINDOW`` words that also starts earlier (in a document with a
smaller id, or further up in the same one) is removed. Most windows occur once,
so a count-min sketch first finds those that may repeat:

1. Documents are packed into compressed blocks of about a million words. Each block adds
   its windows to the sketch. What is counted is one short shingle per window, the one
   with the smallest hash, which neighbouring windows mostly share; equal windows choose
   equal shingles. The sketch is as large as the corpus needs and merged slice by slice, each in
   a task of its own; the slice then tells each block which of the block's own cells count two or more.
   Counts are never too low, so no repeat is lost, and nothing is broadcast.
2. Only windows whose estimate is two or more are grouped, by 95 bits of two hashes of all
   their words. A block settles its own repeats and asks about the first occurrence only, so a
   passage found in a third of all documents gives one row per block.
3. Blocks with repeated windows are unpacked without them.

Both hashes together are taken for the words themselves: among 10^12 different windows, the chance that
any two agree in both is about 1 in 80,000.

Edge cases: a NULL text has no words, and neither has an empty one. A text
shorter than a window is never changed. Rows with a NULL id come after all
others and are a document each. Rows equal in id and text are one document read
twice and do not remove each other's words; different texts under one id are
different documents. An empty table gives an empty result. Only ``doc_id`` and
``text`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.text import WordBlock, blocks_of_words, ids_and_texts
from salesflow.session import fresh_folder

WINDOW = 20
SHINGLE = 8
BLOCK_CHARS = 6_000_000
LAST_ID = 2**63 - 1


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes, by doubling."""
    done, width, runs, at = None, 0, words, 1
    while True:
        if length & at:
            done = runs if done is None else _joined(done, runs[width:])
            width += at
        at *= 2
        if at > length:
            return done
        runs = _joined(runs, runs[at // 2 :])


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first[: len(second)] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0xBF58476D1CE4E5B9) + second[: len(mixed)]


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def window_anchors(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the anchor shingle of each, and every distinct anchor occurrence.

    ``ends`` has, for each word, where its document ends. Windows stay within documents.
    """
    if len(words) < WINDOW:
        none = np.zeros(0, dtype=np.uint64)
        return none.astype(np.int64), none, none
    spread = WINDOW - SHINGLE + 1
    shingles = run_hashes(words, SHINGLE) | np.uint64(1)
    lowest = _sliding(shingles, spread, np.minimum)
    inside = np.arange(len(lowest)) + WINDOW <= ends[: len(lowest)]
    # A shingle is an anchor where it is the lowest of some window that holds it.
    padded = np.zeros(len(lowest) + 2 * (spread - 1), dtype=np.uint64)
    padded[spread - 1 : spread - 1 + len(lowest)] = np.where(inside, lowest, np.uint64(0))
    chosen = shingles[_sliding(padded, spread, np.maximum) == shingles]
    starts = np.flatnonzero(inside)
    return starts, lowest[starts], chosen


def sketch_cells(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells that count an anchor, one in each half of a sketch of ``2**bits`` cells."""
    low = np.uint64(65 - bits)
    first, second = (anchors * np.uint64(c) >> low for c in (0x94D049BB133111EB, 0xD6E8FEB86659FD93))
    return first, second + np.uint64(2 ** (bits - 1))


def sketch_shape(chars: int) -> tuple[int, int]:
    """Address bits of a sketch for a corpus of ``chars`` characters, and of one slice of it.

    About one word in seven is an anchor, so at half a cell per character some 3 % of the cells are in use.
    Slices stay within 2**27 cells, a byte each while they are merged.
    """
    bits = max(22, (chars // 2).bit_length())
    return bits, min(27, max(22, bits - 10))


def _packed_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents in the order of their ids, packed into one compressed value per block."""

    def packed() -> pd.DataFrame:
        docs = pd.concat(parts).sort_values(["doc_id", "version"], ignore_index=True)
        batch = pa.RecordBatch.from_pandas(docs[["doc_id", "version", "text"]], preserve_index=False)
        sink, options = pa.BufferOutputStream(), pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=9))
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        number = (TaskContext.get().partitionId() << 33) + done
        return pd.DataFrame({"block": [number], "chars": [held], "docs": [sink.getvalue().to_pybytes()]})

    parts, held, done = [], 0, 0
    for batch in batches:
        sizes = batch["text"].str.len().to_numpy()
        while len(batch):
            fits = max(1, int(np.searchsorted(np.cumsum(sizes), BLOCK_CHARS - held, side="right")))
            parts.append(batch.iloc[:fits])
            held += int(sizes[:fits].sum())
            batch, sizes = batch.iloc[fits:], sizes[fits:]
            if len(batch) or held >= BLOCK_CHARS:
                yield packed()
                parts, held, done = [], 0, done + 1
    if parts:
        yield packed()


def _unpacked(docs: bytes) -> tuple[pd.DataFrame, WordBlock]:
    frame = pa.ipc.open_stream(docs).read_pandas()
    return frame, next(blocks_of_words(frame["text"], most_words=2**62))


def _cells_of_block(block: WordBlock, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sketch cells of a block, and whether it counts each more than once itself."""
    _, _, anchors = window_anchors(block.hashes, block.ends)
    cells, n = np.unique(np.concatenate(sketch_cells(anchors, bits)), return_counts=True)
    return cells, n > 1


def _partial_sketches(bits: int, slice_bits: int) -> callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for number, docs in zip(batch["block"], batch["docs"]):
                cells, again = _cells_of_block(_unpacked(docs)[1], bits)
                slices = (cells >> np.uint64(slice_bits)).astype(np.int64)
                starts = np.flatnonzero(np.diff(slices, prepend=-1))
                rows = []
                for a, b in zip(starts, [*starts[1:], len(cells)]):
                    inside = (cells[a:b] & np.uint64(2**slice_bits - 1)).astype("<u4")
                    steps = packer.compress(np.diff(inside, prepend=inside[:1]).tobytes())
                    rows.append((slices[a], number, int(inside[0]), b - a, steps, np.packbits(again[a:b]).tobytes()))
                if rows:
                    yield pd.DataFrame(rows, columns=["slice", "block", "first", "size", "steps", "again"])

    return run


def _repeated_cells(slice_bits: int) -> callable:
    """Task that merges slices one after another and answers every block: which of its cells count two or more."""

    def answers(nth: int, parts: list[tuple]) -> pd.DataFrame:
        unpacker = zstandard.ZstdDecompressor()
        read = lambda first, steps: first + np.cumsum(np.frombuffer(unpacker.decompress(steps), dtype="<u4"), dtype=np.int64)
        counts = np.zeros(2**slice_bits, dtype=np.uint8)
        for _, first, size, steps, again in parts:
            cells = read(first, steps)
            more = 1 + np.unpackbits(np.frombuffer(again, dtype=np.uint8), count=size)
            counts[cells] = np.minimum(counts[cells] + more, 2)
        rows = [(block, nth, np.packbits(counts[read(first, steps)] > 1).tobytes()) for block, first, _, steps, _ in parts]
        return pd.DataFrame(rows, columns=["block", "slice", "repeated"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts = None, []
        for batch in batches:
            for nth, *part in batch[["slice", "block", "first", "size", "steps", "again"]].itertuples(index=False):
                if nth != current and parts:
                    yield answers(current, parts)
                    parts = []
                current = nth
                parts.append(part)
        if parts:
            yield answers(current, parts)

    return run


def _windows_to_settle(bits: int, slice_bits: int) -> callable:
    """Task that lists the windows of a block that may occur in others, each once.

    ``also`` has the word numbers where the block repeats the window itself, which settles those.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, docs, answers in zip(batch["block"], batch["docs"], batch["answers"]):
                frame, block = _unpacked(docs)
                cells, _ = _cells_of_block(block, bits)
                sizes = np.bincount((cells >> np.uint64(slice_bits)).astype(np.int64))
                flags = [
                    np.unpackbits(np.frombuffer(a["repeated"], dtype=np.uint8), count=sizes[a["slice"]])
                    for a in sorted(answers, key=lambda a: a["slice"])
                ]
                repeated = np.concatenate(flags) > 0
                starts, anchors, _ = window_anchors(block.hashes, block.ends)
                first, second = (repeated[np.searchsorted(cells, c)] for c in sketch_cells(anchors, bits))
                starts = starts[first & second]
                if len(starts):
                    yield _first_of_each(number, frame, block, starts)

    return run


def _first_of_each(number: int, frame: pd.DataFrame, block: WordBlock, starts: np.ndarray) -> pd.DataFrame:
    hashes = run_hashes(block.hashes, WINDOW)[starts]
    checks = run_hashes(_rehashed(block.hashes), WINDOW)[starts] >> np.uint64(33)
    doc = np.searchsorted(block.firsts, starts, side="right") - 1
    offset = starts - block.firsts[doc]
    ids, versions = frame["doc_id"].to_numpy(), frame["version"].to_numpy()
    same = np.cumsum((np.diff(ids, prepend=ids[0]) != 0) | (np.diff(versions, prepend=versions[0]) != 0))
    order = np.lexsort((checks, hashes))  # keeps the order of the text among equal windows
    leads = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0))
    lead_of = order[np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]
    # A copy of the document that the first occurrence is in does not repeat it, and asks for itself.
    gone = (same[doc[order]] != same[doc[lead_of]]) | (offset[order] > offset[lead_of])
    asks = order[~gone]
    row_of_lead = np.cumsum(~gone)[leads] - 1
    bounds = np.append(np.flatnonzero(leads), len(order))
    again, also = starts.astype(np.int32)[order], np.full(len(asks), None, dtype=object)
    for k in np.flatnonzero(np.add.reduceat(gone, bounds[:-1], dtype=np.int64)):
        part = slice(bounds[k], bounds[k + 1])
        also[row_of_lead[k]] = again[part][gone[part]]
    in_text = np.argsort(asks)  # neighbours share most of their values, so they pack well in the shuffle
    asks, also = asks[in_text], also[in_text]
    return pd.DataFrame(
        {
            "window": hashes[asks].view(np.int64), "check": checks[asks].astype(np.int32),
            "block": number, "first": block.firsts[doc[asks]], "also": also,
            "doc_id": ids[doc[asks]], "version": versions[doc[asks]], "offset": offset[asks],
        }
    )


def _rehashed(words: np.ndarray) -> np.ndarray:
    """Word hashes for the second hash of a window, mixed so that it does not depend on the first."""
    mixed = (words ^ (words >> np.uint64(31))) * np.uint64(0xFF51AFD7ED558CCD)
    return mixed ^ (mixed >> np.uint64(33))


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _without_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for docs, gone in zip(batch["docs"], batch["gone"]):
            frame = pa.ipc.open_stream(docs).read_pandas()
            texts = [t.encode("utf-8", "surrogatepass").split() for t in frame["text"]]
            firsts = np.concatenate([[0], np.cumsum([len(words) for words in texts])]).astype(np.int64)
            starts = np.unique(np.asarray([] if gone is None else gone, dtype=np.int64))
            depth = np.bincount(starts, minlength=firsts[-1] + 1) - np.bincount(starts + WINDOW, minlength=firsts[-1] + 1)
            covered = np.cumsum(depth) > 0
            rows = []
            for doc_id, words, a, b in zip(frame["doc_id"], texts, firsts[:-1], firsts[1:]):
                cut = covered[a:b]
                left = [w for w, lost in zip(words, cut.tolist()) if not lost] if cut.any() else words
                kept = b" ".join(left).decode("utf-8", "surrogatepass") if cut.any() else None
                rows.append((doc_id, b - a, int(cut.sum()), _digest(left), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text``.

    ``kept_text`` has the words that stay, joined by single spaces; it is NULL
    where nothing was removed, as the document then stays as it is.
    """
    spark = docs.sparkSession
    # A document is known by its id and version together: its text's hash, or the row's own number where there is no id.
    version = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("text"))
    texts = ids_and_texts(docs).select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), "text", version.alias("version"))
    folder = fresh_folder(spark, "blocks")
    schema = "block long, chars long, docs binary"
    texts.mapInPandas(_packed_blocks, schema).write.option("compression", "none").parquet(folder)
    blocks = spark.read.schema(schema).parquet(folder)

    shape = sketch_shape(blocks.agg(F.coalesce(F.sum("chars"), F.lit(0))).first()[0])
    cells = "slice long, block long, first long, size long, steps binary, again binary"
    partial = blocks.select("block", "docs").mapInPandas(_partial_sketches(*shape), cells)
    slices = partial.repartition(2 ** (shape[0] - shape[1]), "slice").sortWithinPartitions("slice")
    answers = slices.mapInPandas(_repeated_cells(shape[1]), "block long, slice long, repeated binary")
    # One bit per anchor. Stored, so that Spark knows their size and moves them to the blocks while they are few.
    answer_folder = fresh_folder(spark, "answers")
    answers.groupBy("block").agg(F.collect_list(F.struct("slice", "repeated")).alias("answers")).write.parquet(answer_folder)
    answers = spark.read.schema("block long, answers array<struct<slice: long, repeated: binary>>").parquet(answer_folder)

    asked = blocks.select("block", "docs").join(answers, "block").mapInPandas(
        _windows_to_settle(*shape),
        "window long, check int, block long, first int, also array<int>, doc_id long, version long, offset int",
    )
    # Windows are most of what is shuffled. Besides its hashes only the offset, given once and last, differs
    # from the window before, so that a row packs into few bytes.
    place = F.struct("doc_id", "version", "offset").alias("place")
    asked = asked.select("window", "check", "block", "first", "also", place)
    earliest = F.min("place").over(Window.partitionBy("window", "check"))
    start = F.array(F.col("first") + F.col("place.offset"))
    repeats = F.when(F.col("place") > earliest, F.concat(start, F.coalesce("also", F.array().cast("array<int>"))))
    found = asked.select("block", F.coalesce(repeats, "also").alias("gone")).where("gone IS NOT NULL")
    found = found.groupBy("block").agg(F.flatten(F.collect_list("gone")).alias("gone"))  # a block's own words at most
    kept = blocks.select("block", "docs").join(found, "block", "left").mapInPandas(
        _without_repeats, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID)))
