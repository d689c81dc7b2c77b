"""Token ids of a corpus in compressed binary files.

Documents are put in the order of their ids, tokenized, and written as rows of a
Parquet table, which any storage that Spark writes to can hold and whose commit
survives lost tasks. A row is one group: ``part`` and ``nth`` give its place in the
order, ``size`` its number of ids, ``documents`` has the documents' ids and token counts, and ``blocks`` the
packed blocks of ids (see ``token_coder``). Each group can be read alone.

A document's ids are followed by ``END_ID``, so an empty text has one id. A NULL text
counts as empty; rows with a NULL id come last and keep it; rows that repeat an id
follow each other. An empty table gives files without groups. Only ``doc_id`` and
``text`` are read.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesflow.llm.text import ids_and_texts
from salesflow.llm.token_coder import pack_blocks, unpack_blocks

END_ID = 2
GROUP_IDS = 1 << 23
REMEMBERED_WORDS = 400_000
LAST_ID = 2**63 - 1
GROUP_SCHEMA = "part int, nth int, size long, documents binary, blocks array<binary>"


class WordTokenizer:
    """A byte-level tokenizer that remembers the ids of words.

    Its split pattern never lets a token reach over a single space between two
    words, so a text's ids are those of its words, each with the space before it.
    New words are encoded together, a line each: a line feed before a space is always
    a token of its own, so its id parts them again. Words that hold a line feed are
    encoded alone, and texts with white space next to white space whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        split = json.loads(definition).get("pre_tokenizer") or {}
        line_feed = self._ids("\n")
        self._by_word = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and len(line_feed) == 1
        )
        self._line_feed = line_feed[0] if self._by_word else None
        self._uneven = re.compile(r"\s\s|^\s|\s$")
        self._words: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        lines = [w for w in words if "\n" not in w]
        ids = self._ids("".join(f" {w}\n" for w in lines) + " ")
        ends = np.flatnonzero(ids == self._line_feed)
        data, start = ids.tobytes(), 0
        for word, end in zip(lines, (ends * 4).tolist(), strict=True):
            self._words[word] = data[start:end]
            start = end + 4
        self._words.update((w, self._ids(f" {w}").tobytes()) for w in words if "\n" in w)

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        if not self._by_word or self._uneven.search(text):
            return self._ids(text).tobytes()
        first, *words = text.split(" ")
        missing = set(words).difference(self._words)
        if len(self._words) + len(missing) > REMEMBERED_WORDS:
            self._words.clear()
            missing = set(words)
        if missing:
            self._learn(list(missing))
        return self._ids(first).tobytes() + b"".join(map(self._words.__getitem__, words))


@lru_cache(maxsize=2)
def loaded(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, kept for the later tasks of a worker."""
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Tokenize all texts and write their ids to ``path``, documents in ascending order of id."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def group(part: int, nth: int, ids: list[int], encoded: list[bytes]) -> pa.RecordBatch:
        flat = np.frombuffer(b"".join(encoded), dtype="<u4").astype(np.int64)
        index = np.array([ids, [len(e) // 4 for e in encoded]], dtype="<i8").tobytes()
        row = {"part": part, "nth": nth, "size": len(flat), "documents": index, "blocks": pack_blocks(flat)}
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row.values(), kinds)], list(row))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, nth = loaded(definition.value), TaskContext.get().partitionId(), 0
        end, ids, encoded, held = struct.pack("<I", END_ID), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                encoded.append(tokenizer.encode(text.as_py()) + end)
                held += len(encoded[-1]) // 4
                if held >= GROUP_IDS:
                    yield group(part, nth, ids, encoded)
                    nth, ids, encoded, held = nth + 1, [], [], 0
        if ids:
            yield group(part, nth, ids, encoded)

    ordered = (
        ids_and_texts(docs)
        .withColumn("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(encode, GROUP_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of token files, in no particular order.

    ``start`` is the number of ids of all documents before it, ``n_tokens`` counts
    its own with the end, ``ids_crc32`` is their CRC-32 and ``ids`` has them.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, nth, index, blocks in zip(*(batch[c] for c in ("part", "nth", "documents", "blocks"))):
                ids = unpack_blocks(blocks.as_py())
                doc_ids, counts = np.frombuffer(index.as_py(), dtype="<i8").reshape(2, -1)
                ends = np.cumsum(counts)
                crcs = [zlib.crc32(ids[b - n : b].tobytes()) for b, n in zip(ends, counts)]
                columns = {
                    "part": pa.array(np.full(len(ends), part.as_py(), dtype=np.int32)),
                    "nth": pa.array(np.full(len(ends), nth.as_py(), dtype=np.int32)),
                    "doc_id": pa.array(doc_ids),
                    "offset": pa.array(ends - counts),
                    "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array(crcs, pa.int64()),
                }
                if with_ids:
                    offsets = pa.array(np.append(0, ends), pa.int32())
                    columns["ids"] = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "part int, nth int, doc_id long, offset long, n_tokens long, ids_crc32 long"
    groups = spark.read.schema(GROUP_SCHEMA).parquet(path)
    found = groups.mapInArrow(decode, schema + (", ids array<int>" if with_ids else ""))
    sizes = groups.select("part", "nth", "size")  # one row per 8 million ids
    before = F.sum("size").over(Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return found.join(sizes.select("part", "nth", before.alias("before")), ["part", "nth"]).select(
        F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"),
        (F.col("before") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids_crc32",
        *(["ids"] if with_ids else []),
    )
