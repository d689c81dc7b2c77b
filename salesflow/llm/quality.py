"""Document quality by weak supervision.

Several simple rules look at a text. Each votes that the text is good, votes
that it is poor, or abstains. How far each rule can be trusted is estimated
from the votes themselves by expectation-maximisation (no labels are used),
and a document stays when its posterior probability of being good is at least
one half. One rule's objection is therefore weighed against what the others
say, instead of every rule having to pass.

Everything per document is a built-in Spark expression. The estimation works
on the table of distinct vote patterns with their counts; with r rules that
table has at most 3**r rows however many documents there are.

Edge cases: a NULL text counts as empty and has no words; texts under
``MIN_WORDS`` words and texts with more than a fifth of their words in
repeated five-word windows fail outright. An empty table gives an empty
result. Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.text import whole_text

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
GOOD, POOR, ABSTAIN = 1, -1, 0


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words_in_repeated_windows(words: Column) -> Column:
    """Number of words lying in a window of five words that the text has twice or more."""

    def covered(hashes: Column) -> Column:
        starts = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = lambda x, j: F.get(s, j)["h"] == x["h"]
            hit = F.filter(s, lambda x, j: F.coalesce(same(x, j + 1), F.lit(False)) | ((j > 0) & same(x, F.greatest(j - 1, F.lit(0)))))
            return _let(F.sort_array(F.transform(hit, lambda x: x["i"])), lambda at: _covered_length(at))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(starts, repeated))

    def windows(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(at, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(hashed, lambda w: _let(windows(w), covered)))


def _covered_length(starts: Column) -> Column:
    """Words covered by the windows beginning at the sorted ``starts``."""
    step = lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))
    return F.aggregate(F.transform(starts, step), F.lit(0), lambda total, x: total + x)


def text_measures(text: Column) -> Column:
    """Counts over one whole text, as a struct."""

    def measures(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        length = F.aggregate(words, F.lit(0).cast("long"), lambda total, w: total + F.length(w))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            length.alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.regexp_count(text, F.lit(r"\p{L}")).cast("long").alias("n_letters"),
            F.regexp_count(text, F.lit(r"[.!?,;:]{2}")).cast("long").alias("n_mark_runs"),
            _words_in_repeated_windows(words).cast("long").alias("n_repeat_words"),
        )

    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(F.struct(words.alias("words"), lines.alias("lines")), measures)


def _vote(good: Column, poor: Column) -> Column:
    return F.when(poor, POOR).when(good, GOOD).otherwise(ABSTAIN)


def rule_votes(m: Column) -> list[Column]:
    """The votes of all rules on a text with measures ``m``."""
    n = F.greatest(m["n_words"], F.lit(1))
    mean = m["word_chars"] / n
    letters = F.greatest(m["n_letters"], F.lit(1))
    return [
        _vote(m["n_symbols"] < 0.01 * n, m["n_symbols"] > 0.1 * n),
        _vote(m["n_repeat_words"] < 0.05 * n, m["n_repeat_words"] > 0.15 * n),
        _vote(m["n_dup_lines"] == 0, m["n_dup_lines"] > 0.3 * m["n_lines"]),
        _vote(m["n_capitals"] < 0.15 * letters, m["n_capitals"] > 0.4 * letters),
        _vote(m["n_mark_runs"] < 0.02 * n, m["n_mark_runs"] > 0.1 * n),
        _vote((mean >= 3) & (mean <= 12), (mean < 2) | (mean > 25)),
        _vote(m["n_letters"] > 0.8 * m["word_chars"], m["n_letters"] < 0.6 * m["word_chars"]),
    ]


def with_votes(docs: DataFrame, row: str = "row", measures: str = "measures", votes: str = "votes") -> DataFrame:
    """Each document as a struct, beside its measures and its vote pattern."""
    measured = docs.select(F.struct("*").alias(row), text_measures(whole_text()).alias(measures))
    return measured.withColumn(votes, F.array(*rule_votes(F.col(measures))))


def base_failed(m: Column) -> Column:
    """Too short, or too much of the text repeats."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def estimate_posteriors(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of being good for each vote pattern, by expectation-maximisation.

    Every rule has a chance of each vote on good and on poor texts. The start
    is the majority vote, and a little prior weight says that a rule is more
    often right than wrong, which keeps the two classes from changing places.
    """
    if not patterns:
        return {}
    votes = (GOOD, ABSTAIN, POOR)
    prior_votes = {True: {GOOD: 8.0, ABSTAIN: 1.5, POOR: 0.5}, False: {GOOD: 4.0, ABSTAIN: 2.0, POOR: 4.0}}
    n_rules = len(next(iter(patterns)))
    posterior = {p: 1 / (1 + math.exp((n_rules + 2) * p.count(POOR) - p.count(GOOD))) for p in patterns}
    for _ in range(rounds):
        mass = {True: 9.0, False: 1.0}
        seen = {c: [dict(prior_votes[c]) for _ in range(n_rules)] for c in (True, False)}
        for p, n in patterns.items():
            for c, share in ((True, posterior[p]), (False, 1 - posterior[p])):
                mass[c] += n * share
                for rule, v in enumerate(p):
                    seen[c][rule][v] += n * share
        chance = {c: [{v: math.log(r[v] / sum(r.values())) for v in votes} for r in seen[c]] for c in seen}
        for p in patterns:
            good, poor = (math.log(mass[c]) + sum(chance[c][rule][v] for rule, v in enumerate(p)) for c in (True, False))
            posterior[p] = 1 / (1 + math.exp(min(700.0, poor - good)))
    return posterior


def quality_probability(judged: DataFrame, votes: str = "votes") -> Callable[[Column], Column]:
    """Posterior probability of being good, as a function of a vote pattern that ``judged`` holds."""
    counted = judged.groupBy(votes).count().collect()  # at most 3**rules rows
    posterior = estimate_posteriors({tuple(r[0]): r[1] for r in counted})
    if not posterior:
        return lambda pattern: F.lit(None).cast("double")
    pairs = [F.lit(x) for p, q in sorted(posterior.items()) for x in (",".join(map(str, p)), q)]
    return lambda pattern: F.try_element_at(F.create_map(*pairs), F.array_join(pattern.cast("array<string>"), ","))


def quality_report(docs: DataFrame, checkpoint) -> DataFrame:
    """One row per document: its measures, the outright checks, the probability and the verdict.

    ``checkpoint`` stores the measured rows, so the texts are read once.
    """
    judged = checkpoint(with_votes(docs.select("doc_id", "text")).select("row.doc_id", "measures", "votes"))
    failed = base_failed(F.col("measures"))
    good = quality_probability(judged)(F.col("votes"))
    return judged.select(
        "doc_id",
        *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & (good >= 0.5)).alias("kept"),
        good.alias("quality"),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`quality_report` rejects, columns unchanged.

    The vote counts and the filter each read the texts once; nothing is shuffled but the counts.
    """
    probability = quality_probability(with_votes(docs))

    def stays(m: Column) -> Column:
        return ~base_failed(m) & (probability(F.array(*rule_votes(m))) >= 0.5)

    return docs.where(_let(text_measures(whole_text()), stays))
