"""Language identification by cross-parsing.

For each language, a suffix automaton of some labelled text knows every string
that occurs in it. A document is read along the automaton for as long as
possible; where no string goes on, a new phrase begins. The language whose text
needs the fewest phrases, each weighted with the bits that point into a text of
its length, is the document's.

The labelled text per language is a bounded sample: ``SAMPLE_DOCS`` documents,
``SAMPLE_CHARS`` characters from the middle of each. Every document is read from
its first to its last character. Only letters count; case is folded, and what
lies between letters is one gap.

Edge cases: a text that is NULL or has no letter is ``und`` with score 0. Rows
without a label are predicted but not learned from. Without any labelled row all
texts are ``und``. Equal costs go to the language that sorts first. Repeated rows
are predicted alike; an empty table gives an empty result. Only the text is an
input of a prediction.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
SAMPLE_DOCS = 80
SAMPLE_CHARS = 400
LETTERS = 62  # letters with a code of their own; the others share one
GAP, OTHER = 0, 1
WIDTH = LETTERS + 2


def letter_codes(samples: dict[str, str]) -> np.ndarray:
    """Code of every Unicode character: gap, one of the usual letters of the samples, or another letter."""
    codes = np.zeros(0x110000, dtype=np.uint8)
    codes[[c for c in range(0x110000) if chr(c).isalpha()]] = OTHER
    usual = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
    for nth, (letter, _) in enumerate(sorted(usual.items(), key=lambda x: (-x[1], x[0]))[:LETTERS]):
        codes[ord(letter)] = nth + 2
    return codes


def encoded(text: str, codes: np.ndarray) -> np.ndarray:
    """The text as letter codes, each gap reduced to one code."""
    found = codes[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    return found[(found != GAP) | (np.append(GAP, found[:-1]) != GAP)]


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Transitions of the automaton of all substrings; -1 where no string goes on."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new, at = len(moves), last
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            old = moves[at][symbol]
            if length[old] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[old]))
                link.append(link[old])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(symbol) == old:
                    moves[at][symbol] = copy
                    at = link[at]
                link[old] = old = copy
            link[new] = old
        last = new
    table = np.full((len(moves), WIDTH), -1, dtype=np.int32)
    for state, known in enumerate(moves):
        table[state, list(known)] = list(known.values())
    return table


class Parser:
    """Reads texts along the automata of all languages at once.

    An entry of ``steps`` is the next state's offset, doubled, plus 1 where a
    new phrase begins.
    """

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.codes = letter_codes(samples)
        tables, roots, self.bits = [], [], []
        for name in self.languages:
            symbols = encoded(samples[name], self.codes)
            table = suffix_automaton(symbols.tolist())
            root = sum(len(t) for t in tables)
            fresh = np.maximum(table[0], 0)
            tables.append(np.where(table >= 0, 2 * WIDTH * (table + root), 2 * WIDTH * (fresh + root) + 1))
            roots.append(WIDTH * root)
            self.bits.append(np.log2(len(symbols) + 2))
        self.steps = np.concatenate([np.zeros((0, WIDTH)), *tables]).astype(np.int32).ravel()
        self.roots = np.array(roots, dtype=np.int32)

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Number of phrases of each text (columns) in each language (rows)."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        symbols, starts = np.concatenate(texts), np.concatenate([[0], np.cumsum(lengths)[:-1]])[order]
        active = len(texts) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), side="right")
        state = np.repeat(self.roots[:, None], len(texts), axis=1)
        count = np.ones(state.shape, dtype=np.int64)
        for at, n in enumerate(active.tolist()):
            step = self.steps[state[:, :n] + symbols[starts[:n] + at]]
            state[:, :n] = step >> 1
            count[:, :n] += step & 1
        result = np.empty_like(count)
        result[:, order] = count
        return result

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the score is the saving over the second-best language, 0 to 1."""
        symbols = [encoded(text, self.codes) for text in texts]
        legible = [k for k, s in enumerate(symbols) if (s != GAP).any()]
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if legible and self.languages:
            cost = self.phrases([symbols[k] for k in legible]) * np.array(self.bits)[:, None]
            best = cost.argmin(axis=0)
            ranked = np.sort(cost, axis=0)
            scores[legible] = 1 - ranked[0] / ranked[1] if len(cost) > 1 else 1.0
            for k, nth in zip(legible, best):
                names[k] = self.languages[nth]
        return names, scores


def labelled_samples(training: DataFrame) -> dict[str, str]:
    """A bounded sample of text for each label of ``training``, chosen by a hash of the id."""
    known = training.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, 2.0 * SAMPLE_DOCS / n)])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - SAMPLE_CHARS) / 2).cast("int"))
    chosen = known.where(place < F.try_element_at(share, F.col("lang"))).select(
        "lang", place.alias("place"), F.substring("text", middle, F.lit(SAMPLE_CHARS)).alias("passage")
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(chosen.collect()):
        samples.setdefault(row["lang"], []).append(row["passage"])
    return {name: "\n".join(found[:SAMPLE_DOCS]) for name, found in samples.items()}


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.

    ``held_out`` is a condition on ``docs``; rows for which it is true are never learned from.
    """
    held = F.coalesce(held_out, F.lit(False))
    shared = docs.sparkSession.sparkContext.broadcast(labelled_samples(docs.where(~held)))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parser = Parser(shared.value)
        for batch in batches:
            names, scores = parser.predict(batch["text"].tolist())
            yield batch[["doc_id", "held_out"]].assign(lang_pred=names, score=scores)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), held.alias("held_out"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts.mapInPandas(predict, "doc_id long, held_out boolean, lang_pred string, score double")
