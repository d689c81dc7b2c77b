"""Spelling variants: words one typing error apart, each led back to its usual form.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
The error leaves one half of the word whole, so near words are found half by half:

1. Words are counted, and each is sent to where words with the same first half meet and
   to where words with the same second half meet. Groups of such words are put in blocks
   of bounded size; a group too large for one is dealt over several, and asked in all.
2. Per block, an FM-index over the words, with a delimiter between them, is kept as
   intervals of suffix ranks. The whole half of each word narrows its interval first; then the
   search goes on across the other half and branches once, into each letter
   that the index holds there. First halves are read forwards, second halves backwards.
3. A word's form is its most frequent near word, if at least twice as frequent, and
   its root is where the chain of forms ends.

A word is a run of Latin letters (A to Z and U+00C0 to U+00FF), lower-cased in A to Z only.

Edge cases: a NULL text has no words. Repeated rows count each time. Among near words of
equal frequency the first in code-point order is the form. Words may be of any length.
An empty table gives an empty result. Only ``text`` is read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.text import whole_text
from salesflow.session import checkpointed

BLOCK_WORDS = 100_000
SHORTEST = 5

_LETTER = lambda b: chr(b).isascii() and chr(b).isalpha() or b >= 0xC0
#: Latin-1 bytes of words, lower-cased in A to Z; all else is white space.
LETTERS = bytes((b | 0x20 if b < 0x80 else b) if _LETTER(b) else 0x20 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """The words of a text in Latin-1, one byte per letter."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def vocabulary(docs: DataFrame, least: int = 3) -> DataFrame:
    """Words of at least five letters that occur ``least`` times or more: word, n."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            kept = [(w.decode("latin-1"), n) for w, n in seen.items() if len(w) >= SHORTEST]
            return pd.DataFrame(kept, columns=["word", "n"])

        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words_of(text))
                if len(seen) > 1_000_000:
                    yield rows()
                    seen.clear()
        yield rows()

    parts = docs.select(whole_text().alias("text")).mapInPandas(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class WordIndex:
    """FM-index over words: intervals of suffix ranks, narrowed from the last letter to the first."""

    def __init__(self, words: list[str]):
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        self.alphabet, codes = np.unique(letters, return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        self.starts, self.lengths, self.letters = starts[:-1], lengths, codes + 1
        # Each word has a delimiter before it, and one ends the text.
        text = np.zeros(len(codes) + len(words) + 1, dtype=np.int64)
        text[np.arange(len(codes)) + np.repeat(np.arange(len(words)), lengths) + 1] = self.letters
        self.size = len(text)
        order = self._suffix_order(text, len(words) + 1)
        before = text[order - 1]
        before[order == 0] = 0
        self.before = before
        self.ranks = np.sort(before * (self.size + 1) + np.arange(self.size))
        self.heads = np.flatnonzero((before == 0) & (order > 0) & (text[order] > 0))
        self.head_word = np.cumsum(text == 0)[order[self.heads]] - 1
        self.delimiters = len(words) + 1

    @staticmethod
    def _suffix_order(text: np.ndarray, delimiters: int) -> np.ndarray:
        """Suffixes in order, by doubling the letters compared; each delimiter is a letter of its own."""
        rank = text + delimiters
        rank[text == 0] = np.arange(delimiters)
        width, size = 1, len(text)
        while True:
            key = rank * (size + delimiters + int(text.max(initial=0)) + 2)
            key[:-width] += rank[width:] + 1
            order = np.argsort(key, kind="stable")
            fresh = np.diff(key[order], prepend=-1) != 0
            rank = np.empty(size, dtype=np.int64)
            rank[order] = np.cumsum(fresh) - 1
            width *= 2
            if fresh.all() or width >= size:
                return order

    def narrow(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the same suffixes with one more letter in front."""
        base = letter * (self.size + 1)
        return np.searchsorted(self.ranks, base + low), np.searchsorted(self.ranks, base + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every letter that stands in front of each interval: number of the interval, letter, new interval.

        Intervals of one depth are equal or apart, so together they hold each word at most once.
        """
        first, at, which = np.unique(low, return_index=True, return_inverse=True)
        sizes = high[at] - first
        owner = np.repeat(np.arange(len(first)), sizes)
        rows = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]
        width = len(self.alphabet) + 1
        found = np.unique(owner * width + self.before[rows])
        found = found[found % width > 0]
        owner, letter = found // width, found % width
        new_low, new_high = self.narrow(first[owner], high[at][owner], letter)
        n_of = np.bincount(owner, minlength=len(first))
        begin = np.cumsum(n_of) - n_of
        times = n_of[which]
        source = np.repeat(np.arange(len(low)), times)
        pick = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + begin[which][source]
        return source, letter[pick], new_low[pick], new_high[pick]

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which intervals hold a suffix that is a whole word, and that word."""
        at = np.searchsorted(self.heads, low)
        held = np.flatnonzero((at < len(self.heads)) & (self.heads[np.minimum(at, len(self.heads) - 1)] < high))
        return held, self.head_word[at[held]]


def one_error_apart(words: list[str], asks: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word that asks and a word one replaced or one additional letter away.

    The last ``whole`` letters of each asking word are matched exactly; the error lies before them.
    """
    index = WordIndex(words)
    ends = index.starts + index.lengths
    letter_at = lambda word, read: index.letters[ends[word] - 1 - read]
    exact = np.flatnonzero(asks)
    low, high = np.zeros(len(exact), dtype=np.int64), np.full(len(exact), index.delimiters)
    # States after the error: the asking word and its interval.
    none = np.zeros(0, dtype=np.int64)
    erred, e_low, e_high = none, none, none
    found = []
    for read in range(int(index.lengths[exact].max(initial=-1)) + 1):
        crossing = np.flatnonzero(whole[exact] <= read)
        source, letter, b_low, b_high = index.branches(low[crossing], high[crossing])
        word = exact[crossing][source]
        at_end = index.lengths[word] == read
        differs = at_end | (letter != letter_at(word, np.minimum(read, index.lengths[word] - 1)))
        word, b_low, b_high, at_end = word[differs], b_low[differs], b_high[differs], at_end[differs]
        # One letter more than the asking word has.
        erred, e_low, e_high = np.append(erred, word), np.append(e_low, b_low), np.append(e_high, b_high)
        done = index.lengths[erred] == read
        held, match = index.whole_words(e_low[done], e_high[done])
        found.append((erred[done][held], match))
        erred, e_low, e_high = erred[~done], e_low[~done], e_high[~done]
        e_low, e_high = index.narrow(e_low, e_high, letter_at(erred, read))
        # One letter replaced.
        erred = np.append(erred, word[~at_end])
        e_low, e_high = np.append(e_low, b_low[~at_end]), np.append(e_high, b_high[~at_end])
        alive = e_low < e_high
        erred, e_low, e_high = erred[alive], e_low[alive], e_high[alive]
        going = index.lengths[exact] > read
        exact, low, high = exact[going], low[going], high[going]
        low, high = index.narrow(low, high, letter_at(exact, read))
        alive = low < high
        exact, low, high = exact[alive], low[alive], high[alive]
    if not found:
        return none, none
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _near_in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words within sorted groups; a block ends with a group once it is large enough."""

    def searched(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for backwards, part in rows.groupby("backwards"):
            asked = part[part["asks"]].drop_duplicates("word")
            part = pd.concat([asked, part[part["held"] & ~part["word"].isin(asked["word"])].drop_duplicates("word")])
            words, n = part["word"].tolist(), part["n"].to_numpy()
            lengths = np.array([len(w) for w in words])
            # The index reads from the end: words are turned round where the first half is whole.
            turned = words if backwards else [w[::-1] for w in words]
            whole = lengths - lengths // 2 if backwards else lengths // 2
            asks = np.arange(len(words)) < len(asked)
            a, b = one_error_apart(turned, asks, whole)
            both = np.array(words, dtype=object)
            for one, other in ((a, b), (b, a)):
                yield pd.DataFrame({"word": both[one], "near": both[other], "near_n": n[other]})

    parts, held = [], 0
    for batch in batches:
        groups = batch[["backwards", "half", "share"]]
        while len(batch):
            if held >= BLOCK_WORDS:
                same = (groups == last).all(axis=1).to_numpy()
                cut = len(batch) if same.all() else int(np.argmin(same))
            else:
                cut = min(len(batch), BLOCK_WORDS - held)
            if cut:
                parts.append(batch.iloc[:cut])
                held += cut
                last = groups.iloc[cut - 1]
                batch, groups = batch.iloc[cut:], groups.iloc[cut:]
            if len(batch) and held >= BLOCK_WORDS and not (groups.iloc[0] == last).all():
                yield from searched(pd.concat(parts))
                parts, held = [], 0
    if parts:
        yield from searched(pd.concat(parts))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, in both orders: word, near, near_n."""
    size = F.length("word")
    turned = F.reverse("word")

    def place(backwards: bool, letters: Column, asks: bool) -> Column:
        half = F.substring(turned if backwards else F.col("word"), F.lit(1), letters.cast("int"))
        return F.struct(F.lit(backwards).alias("backwards"), half.alias("half"), F.lit(asks).alias("asks"))

    # A word asks where words share its own half, and waits there for words one letter shorter.
    places = F.array(
        place(False, F.floor(size / 2), True),
        place(False, F.floor((size - 1) / 2), False),
        place(True, F.ceil(size / 2), True),
        place(True, F.ceil((size - 1) / 2), False),
    )
    placed = words.select("word", "n", F.inline(places))
    placed = placed.groupBy("backwards", "half", "word", "n").agg(F.max("asks").alias("asks"))
    group = ["backwards", "half"]
    large = placed.groupBy(group).count().where(F.col("count") > BLOCK_WORDS)
    shares = large.select(*group, F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("shares"))
    dealt = placed.join(shares, group, "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("word"), F.col("shares")).cast("int"))
    everywhere = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("shares") - 1)).otherwise(F.array("own"))
    dealt = dealt.withColumn("share", F.explode(everywhere)).withColumn("held", F.col("share") == F.col("own"))
    group.append("share")
    # Searching takes far longer than reading, so tasks are as many as blocks, however few bytes they read.
    tasks = math.ceil(3 * words.count() / BLOCK_WORDS) + 1
    found = (
        dealt.select(*group, "word", "n", "asks", "held")
        .repartition(tasks, *group)
        .sortWithinPartitions(*group)
        .mapInPandas(_near_in_blocks, "word string, near string, near_n long")
    )
    return found.repartition("word").groupBy("word", "near").agg(F.max("near_n").alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form of each chain: word, root. Each step doubles the length followed.

    A form is at least twice as frequent as its word, so chains are short and never closed.
    """
    links = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = checkpointed(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        links = stepped.select("word", "root")
        if stepped.where("further IS NOT NULL").isEmpty():
            return links


def group_spelling_variants(docs: DataFrame, least: int = 3, ratio: int = 2) -> DataFrame:
    """One row per word: word, form, root, n, n_near and form_n.

    ``form`` is NULL for words without a near word that is at least ``ratio`` times as frequent.
    """
    words = checkpointed(vocabulary(docs, least))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").withColumn("leads", -F.col("best.n") >= ratio * F.col("n"))
    formed = checkpointed(
        joined.select(
            "word",
            F.when(F.col("leads"), F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("leads"), -F.col("best.n")).alias("form_n"),
        )
    )
    roots = follow_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
