"""Shared definitions for document tables: words, white space and safe text columns.

White space is the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; a word is a maximal run of anything else. On
UTF-8 bytes this is what ``bytes.split()`` does, so Spark expressions and
Python tasks agree on every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def whole_text(column: str = "text") -> Column:
    """The text, with NULL as the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.regexp_count(whole_text(column), F.lit(WORD)).cast("long")


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and the whole text, so other columns can neither clash nor be read."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))


class WordBlock(NamedTuple):
    """Hashes of the words of some consecutive documents.

    ``firsts`` has where each document's words begin, and the total at the
    end; ``ends`` has, for each word, where its document ends.
    """

    documents: int
    hashes: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


def blocks_of_words(texts: Iterable[str], most_words: int = 1_000_000, fold_case: bool = False) -> Iterator[WordBlock]:
    """The words of ``texts`` as 64-bit hashes, in blocks of whole documents.

    A block is closed once it holds ``most_words`` words, so its memory is
    bounded by that and the longest document.
    """
    digest = xxhash.xxh64_intdigest

    def block() -> WordBlock:
        lengths = np.array([len(p) for p in parts], dtype=np.int64)
        firsts = np.concatenate([[0], np.cumsum(lengths)])
        hashes = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
        return WordBlock(len(parts), hashes, firsts, np.repeat(firsts[1:], lengths))

    parts, held = [], 0
    for text in texts:
        encoded = text.encode("utf-8", "surrogatepass")
        words = (encoded.lower() if fold_case else encoded).split()
        parts.append(np.fromiter(map(digest, words), dtype=np.uint64, count=len(words)))
        held += len(words)
        if held >= most_words:
            yield block()
            parts, held = [], 0
    if parts:
        yield block()
