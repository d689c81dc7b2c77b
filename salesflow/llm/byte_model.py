"""A context-tree-weighted model of bytes, frozen after counting.

A byte is eight binary choices. In each context (the last 0 to 5 bytes) and at
each choice, a Krichevsky-Trofimov estimate predicts the next bit from counts.
Context-tree weighting gives each context the weight that its own estimate
earned against the estimates of its longer contexts, so all depths are mixed.
A choice that a context has never met is left to the next shorter one.

With frozen counts the mixture is a fixed number for each context and byte. The model is
therefore a table with the log-probability of every byte in every context that the texts hold,
and scoring is a lookup.

The tree is weighed in two parts. Contexts that share their last three bytes are weighed
together in one task; what they add up to for contexts of two bytes and fewer is at most
65,536 times 255 sums, which the driver weighs and sends back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.session import checkpointed

DEPTH = 5
CELLS_AT_ONCE = 1 << 17


def byte_keys(data: np.ndarray) -> np.ndarray:
    """Each byte after the first ``DEPTH`` with its context: the byte before it first, itself last."""
    key = np.zeros(max(len(data) - DEPTH, 0), dtype=np.int64)
    for back in (*range(1, DEPTH + 1), 0):
        key = key << 8 | data[DEPTH - back : len(data) - back]
    return key


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma(x) for x >= 0.5, by Stirling's series after shifting x by 6."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    y = x + 6.0
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of all bits seen."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _choices(key: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Binary choices behind counted bytes: their names, zeros and ones, and for each byte its eight choices and bits.

    A name is the context followed by the bits already known, after a leading one.
    """
    known = np.arange(8)[:, None]
    name, row = np.unique(key >> 8 << 8 | 1 << known | (key & 255) >> (8 - known), return_inverse=True)
    row, bit = row.reshape(8, -1), key >> (7 - known) & 1
    ones = np.bincount(row.ravel(), (bit * n).ravel(), len(name))
    return name, np.bincount(row.ravel(), np.tile(n, 8), len(name)) - ones, ones, row, bit


def _weigh(name: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None) -> tuple[list[tuple], tuple]:
    """Weigh three depths of contexts, the longest first, and add up what the next shorter contexts need.

    ``longer`` holds the summed ln probabilities of still longer contexts. Each depth is given by its counts,
    the weight of its own estimates and the row of each choice in the next shorter depth.
    """
    depths = []
    for _ in range(3):
        own = _block_probability(zeros, ones)
        weighted = own if longer is None else np.logaddexp(own, longer) - np.log(2)
        shorter, up = np.unique(name >> 16 << 8 | name & 255, return_inverse=True)
        depths.append((zeros, ones, np.exp(own - np.log(2) - weighted), up))
        name, (zeros, ones, longer) = shorter, (np.bincount(up, v, len(shorter)) for v in (zeros, ones, weighted))
    return depths, (name, zeros, ones, longer)


def _predict(depths: list[tuple], p: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of a one at each choice of the longest contexts in ``depths``.

    ``p`` is that probability in the next shorter contexts. With their ``a`` and ``b``, a choice that
    a longer context estimates at q has probability a + b * q.
    """
    for zeros, ones, stop, up in reversed(depths):
        own = (ones + 0.5) / (zeros + ones + 1)
        p = np.where(zeros + ones > 0, a[up] + b[up] * own, p[up])
        a, b = a[up] + b[up] * stop * own, b[up] * (1 - stop)
    return p, a, b


def _whole_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys and counts in larger parts; keys that share their last three context bytes stay together."""
    parts, held, enough = [], 0, CELLS_AT_ONCE
    for batch in batches:
        parts.append(batch.to_numpy())
        held += len(batch)
        if held >= enough:
            table = np.concatenate(parts)
            cut = np.searchsorted(table[:, 0], table[-1, 0] >> 24 << 24)
            if cut:
                yield table[:cut, 0], table[:cut, 1]
            parts, held = [table[cut:]], len(table) - cut
            enough = 2 * held + CELLS_AT_ONCE
    if held:
        table = np.concatenate(parts)
        yield table[:, 0], table[:, 1]


def _shorter_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for key, n in _whole_contexts(batches):
        _, sums = _weigh(*_choices(key, n)[:3], None)
        yield pd.DataFrame(dict(zip(("name", "zeros", "ones", "longer"), sums)))


def byte_scores(counts: DataFrame) -> DataFrame:
    """``counts`` with ``score``, log10 of the probability of each byte in its context.

    ``key`` is a byte with its context (see ``byte_keys``) and ``n`` its count. A count of 0 asks for the score of
    a byte that the model hasn't learned there.
    """
    together = F.shiftright("key", 24)
    cells = checkpointed(counts.select("key", "n").repartition(together).sortWithinPartitions("key"))
    sums = cells.mapInPandas(_shorter_sums, "name long, zeros double, ones double, longer double")
    shorter = sums.groupBy("name").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]).toPandas().sort_values("name")
    name = shorter["name"].to_numpy()
    depths, (root, *_) = _weigh(name, *(shorter[c].to_numpy() for c in ("zeros", "ones", "longer")))
    start = np.zeros(len(root))
    shared = counts.sparkSession.sparkContext.broadcast((name, *_predict(depths, start + 0.5, start, start + 1)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, *shorter = shared.value
        for key, n in _whole_contexts(batches):
            name, zeros, ones, row, bit = _choices(key, n)
            depths, (pairs, *_) = _weigh(name, zeros, ones, None)
            at = np.searchsorted(names, pairs)
            p = _predict(depths, *(v[at] for v in shorter))[0][row]
            yield pd.DataFrame({"key": key, "n": n, "score": np.log10(np.where(bit == 1, p, 1 - p)).sum(axis=0)})

    return cells.mapInPandas(score, "key long, n long, score float")
