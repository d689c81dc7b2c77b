"""Spelling variants, collocations and personal data against plain versions of each.

All texts, names, addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesflow.llm import collocations, personal, spelling

SCHEMA = "doc_id long, text string, lang string, word string, n long, phrase string, share int, form string"


def table(spark, rows):
    """Documents from (id, text, language), with columns whose names operators use inside."""
    return spark.createDataFrame([(*r, "word", 1, "phrase", 1, "form") for r in rows], SCHEMA)


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("letters", ["ab", "abcdé"])
def test_index_finds_all_words_one_error_apart(letters):
    rng = random.Random(3)
    for size in (1, 2, 250):
        words = list({"".join(rng.choice(letters) for _ in range(rng.randint(5, 9))) for _ in range(size)})
        lengths = np.array([len(w) for w in words])
        found = set()
        for turned, whole in ((words, lengths - lengths // 2), ([w[::-1] for w in words], lengths // 2)):
            a, b = spelling.one_error_apart(turned, np.ones(len(words), dtype=bool), whole)
            found |= {(words[i], words[j]) for i, j in zip(a, b)}
        assert found == {(a, b) for a in words for b in words if near(a, b) and len(a) <= len(b)}


def variants(texts, least=3, ratio=2):
    fold = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    seen = Counter(fold(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in seen.items() if len(w) >= 5 and c >= least}
    others = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(others[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(others[w]), n.get(form[w])))
    return rows


@pytest.fixture(scope="module")
def misspelt():
    rng = random.Random(8)
    usual = ["planter", "plaster", "Orchard", "sésame", "grower", "growers", "Étage", "a" * 3000]
    texts = [None, "", "no. 5", " ".join(["walnut"] * 24 + ["walnuts"] * 8 + ["walnutse"] * 3)]
    for _ in range(150):
        words = []
        for w in rng.choices(usual, k=20):
            at = rng.randrange(len(w))
            words.append(rng.choice([w] * 6 + [w[:at] + w[at + 1 :], w[:at] + "x" + w[at:]]) if len(w) < 99 else w)
        texts.append(rng.choice([" ", ", ", "-"]).join(words))
    return texts + texts[-3:]


@pytest.mark.parametrize("block_words", [100_000, 4])
def test_spelling_variants(spark, misspelt, monkeypatch, block_words):
    """Also with groups of words far above the size of a block, which are then dealt over several."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    docs = table(spark, [(i, t, "en") for i, t in enumerate(misspelt)])
    got = {tuple(r) for r in spelling.group_spelling_variants(docs).collect()}
    assert got == variants(misspelt)
    assert any(root not in (word, form) for word, form, root, *_ in got)


def test_blocks_end_with_their_groups(monkeypatch):
    """The same pairs come out however the rows are cut into batches and blocks."""
    import pandas as pd

    rng = random.Random(2)
    words = sorted({"".join(rng.choice("abc") for _ in range(6)) for _ in range(300)})
    rows = pd.DataFrame({"backwards": False, "half": [w[:3] for w in words], "share": 0, "word": words})
    rows = rows.assign(n=1, asks=True, held=True)
    results = []
    for block, batch in ((10**6, 10**6), (20, 7), (1, 50)):
        monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
        parts = [rows.iloc[a : a + batch] for a in range(0, len(rows), batch)]
        pairs = pd.concat(spelling._near_in_blocks(iter(parts)))
        results.append(set(zip(pairs["word"], pairs["near"])))
    assert results[0] and results[0] == results[1] == results[2]


def collocation_table(rows, least, covered, top):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i : i + k])) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    longer = defaultdict(int)
    for (lang, p), a in candidates.items():
        for inner in (p[:2], p[1:]) if len(p) == 3 else ():
            longer[lang, inner] = max(longer[lang, inner], a)
    scored = defaultdict(list)
    for (lang, p), a in candidates.items():
        if longer[lang, p] and 100 * longer[lang, p] >= covered * a:
            continue
        score, k = min((1_000_000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
        scored[lang].append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {
        (lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
        for lang, found in scored.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


@pytest.fixture(scope="module")
def phrased():
    rng = random.Random(4)
    words = ["New", "york", "city", "Été", "of", "the", "tea", "cup", "zzß"]
    weights = [9, 1, 1, 2, 6, 6, 2, 2, 1]
    rows = [("en", None), (None, ""), ("en", " \t ")]
    for i in range(400):
        text = rng.choice([" ", "\t ", " ", ", "]).join(rng.choices(words, weights, k=rng.randint(1, 30)))
        rows.append((["en", "en", "en", None][i % 4], text + " new york city."))
    return rows + rows[-5:]


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations(spark, phrased, top):
    docs = table(spark, [(i, t, lang) for i, (lang, t) in enumerate(phrased)])
    got = {tuple(r) for r in collocations.mine_collocations(docs, top=top).collect()}
    assert got == collocation_table(phrased, 10, 50, top)


def test_colliding_fingerprints_change_no_count(monkeypatch):
    """With a filter that lets everything pass, phrases are still told apart by their words."""
    import pandas as pd

    class Filter:
        value = (22, b"\xff" * 2**19)

    batch = pd.DataFrame({"lang": "en", "text": ["a b a b", "b a, a b"]})
    out = pd.concat(collocations._phrases_that_pass(Filter)(iter([batch])))
    counts = {(r.words, r.phrase): r.n for r in out.itertuples()}
    assert counts == {
        (0, ""): 8, (1, "a"): 4, (1, "b"): 4, (2, "a b"): 3, (2, "b a"): 2, (3, "a b a"): 1, (3, "b a b"): 1,
    }


def test_long_word_numbers_are_not_packed():
    columns = [np.array([1, 1, 2**30]), np.array([5, 5, 6]), np.array([7, 7, 8])]
    found, n = collocations._distinct_phrases(columns, 2**31)
    assert [c.tolist() for c in found] == [[1, 2**30], [5, 6], [7, 8]] and n.tolist() == [2, 1]


def pattern_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(number):
        total = 0
        for i, c in enumerate(reversed(number)):
            d = int(c) * (1 + i % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    spans = [(m.start(), k, m.end()) for k, (rule, ok) in rules.items() for m in re.finditer(rule, text) if ok(m)]
    return sorted(spans, key=lambda s: (s[0], list(rules).index(s[1])))


def test_anchors_find_what_patterns_find():
    rng, automaton = random.Random(1), personal.anchors()
    for _ in range(30_000):
        text = "".join(rng.choice("0123456789012345.. --+@@ab,(é") for _ in range(rng.randint(0, 60)))
        found = [s for s in personal.personal_spans(text, automaton) if s[1] in personal.ALWAYS]
        assert found == pattern_spans(text), text


@pytest.mark.parametrize(
    "text, found",
    [
        ("IBAN: GB82 WEST 1234 5698 7654 32 AND MORE", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("IBAN: GB83 WEST 1234 5698 7654 32", []),
        ("account no. DE4455667, tel 030 1234567", [("account", "DE4455667"), ("contact", "030 1234567")]),
        ("hotel 030 1234567 on account of 12 people", []),
        ("https://ann:made-up@db.example.com/x", [("login", "ann:made-up"), ("email", "made-up@db.example.com")]),
        ("see https://www.example.com/a@b", []),
    ],
)
def test_values_after_cues(text, found):
    spans = personal.personal_spans(text, personal.anchors())
    assert [(kind, text[a:b]) for a, kind, b in spans] == found


def test_personal_data_report(spark):
    texts = [None, "", "call +1 (020) 555-0142 or ask jo@example.com", "x" * 100_000 + " 10.0.0.1", "nothing"]
    docs = table(spark, [(None if i == 4 else i, t, "en") for i, t in enumerate(texts)] * 2)
    rows = personal.scan_personal_data(docs).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        spans = pattern_spans(texts[4 if row["doc_id"] is None else row["doc_id"]] or "")
        joined = ",".join(f"{kind}:{a}:{b}" for a, kind, b in spans)
        kinds = Counter(kind for _, kind, _ in spans)
        assert [row[f"n_{k}"] for k in personal.ALWAYS] == [kinds[k] for k in personal.ALWAYS]
        assert (row["spans"], row["base_sha256"]) == (joined, hashlib.sha256(joined.encode()).hexdigest())


def test_empty_tables(spark):
    empty = table(spark, [])
    results = [spelling.group_spelling_variants, collocations.mine_collocations, personal.scan_personal_data]
    assert [run(empty).count() for run in results] == [0, 0, 0]
