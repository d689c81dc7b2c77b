"""Personal data scan: anchors found in one pass, then expanded to whole values.

An Aho-Corasick automaton reads each text once and stops at anchors: at-signs, plus
signs, digits, URL schemes and cues such as ``IBAN`` or ``account no``. At each anchor
a small parser finds where the value around it begins and ends, and checks it:

=========  ==================================================================
email      name, at-sign and a dotted domain
ip         four dotted numbers, none above 255
card       14 to 19 digits, single spaces or hyphens between, with a valid check digit
phone      a plus sign and 10 to 15 digits
login      ``scheme://name@`` or ``scheme://name:password@``
iban       an account number of that form with valid check digits
account    after a cue (account, passport, social security): a token with 6 or more digits
contact    after ``tel:``, ``phone`` or ``mobile``: a number without a plus sign
=========  ==================================================================

The first four kinds don't depend on their surroundings. The others are reported only
where they don't begin inside one of these.

Edge cases: a NULL text counts as empty and has no spans. Spans are code-point
offsets, end exclusive; texts may be of any length. Each row is scanned on its own, so
repeated rows give equal results, and an empty table gives an empty result. Only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

from salesflow.llm.text import ids_and_texts

KINDS = ("email", "ip", "card", "phone", "login", "iban", "account", "contact")
ALWAYS = KINDS[:4]

MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){0,3}")
SPACED_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])*")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

LOGIN = re.compile(r"://[^\s/@:]+(?::[^\s/@]*)?@")
AFTER_CUE = r"(?:\s*(?:number|no|nr|id|#)\b\.?)?\s*[:=#]?\s*"
IBAN = re.compile(AFTER_CUE + r"((?-i:[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}))(?![A-Za-z0-9])", re.IGNORECASE | re.ASCII)
ACCOUNT = re.compile(AFTER_CUE + r"([A-Z]{0,3}[0-9](?:-?[A-Z0-9]){5,})(?![A-Za-z0-9])", re.IGNORECASE | re.ASCII)
CONTACT = re.compile(AFTER_CUE + r"(\(?[0-9][\x20().0-9-]{5,20}[0-9])(?![0-9])", re.IGNORECASE | re.ASCII)

#: Words that announce an identifier, and the kind of parser to use behind them.
CUES = {
    "iban": "iban",
    "account": "account",
    "acct": "account",
    "passport": "account",
    "social security": "account",
    "ssn": "account",
    "tel": "contact",
    "phone": "contact",
    "mobile": "contact",
}


def anchors() -> ahocorasick.Automaton:
    """Automaton of all anchors; each carries its kind and its length."""
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    for text, kind in {"@": "at", "+": "plus", "://": "scheme"}.items():
        automaton.add_word(text, (kind, len(text)))
    for cue, kind in CUES.items():
        for spelling in (cue, cue.upper(), cue.capitalize(), cue.title()):
            automaton.add_word(spelling, (kind, len(cue)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that the others call for."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_length(text: str) -> int:
    """Length of the account number that ``text`` begins with, up to a space or its end; 0 if none is valid."""
    while text:
        moved = text.replace(" ", "")
        if len(moved) >= 15 and int("".join(str(int(c, 36)) for c in moved[4:] + moved[:4])) % 97 == 1:
            return len(text)
        text = text.rpartition(" ")[0]
    return 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _follows_letter(text: str, start: int) -> bool:
    return start > 0 and text[start - 1].isalnum()


def personal_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, str, int]]:
    """Spans of personal data as (start, kind, end), by start and then in the order of ``KINDS``.

    Anchors come in the order of the text, and ``done`` has how far each kind has been
    read, so no character is taken twice for one kind.
    """
    always, cued = [], []
    done = dict.fromkeys(KINDS, 0)
    for last, (anchor, length) in automaton.iter(text):
        start, end = last + 1 - length, last + 1
        if anchor == "digit":
            if start >= done["ip"]:
                m = DOTTED.match(text, start)
                done["ip"] = m.end()
                parts = m[0].split(".")
                if len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts):
                    always.append((start, "ip", m.end()))
            if start >= done["card"]:
                m = SPACED_DIGITS.match(text, start)
                done["card"] = m.end()
                if m.end() - start >= 14:
                    digits = _digits(m[0])
                    if 14 <= len(digits) <= 19 and passes_luhn(digits):
                        always.append((start, "card", m.end()))
        elif anchor == "at":
            name = start
            while name > done["email"] and text[name - 1] in MAILBOX:
                name -= 1
            m = DOMAIN.match(text, start) if name < start else None
            if m:
                done["email"] = m.end()
                always.append((name, "email", m.end()))
        elif anchor == "plus":
            m = PHONE.match(text, start)
            if m and 10 <= len(_digits(m[0])) <= 15:
                always.append((start, "phone", m.end()))
        elif anchor == "scheme":
            m = LOGIN.match(text, start)
            if m:
                cued.append((end, "login", m.end() - 1))
        elif not _follows_letter(text, start):
            m = {"iban": IBAN, "account": ACCOUNT, "contact": CONTACT}[anchor].match(text, end)
            if m and anchor == "iban":
                cued.append((m.start(1), "iban", m.start(1) + iban_length(m[1])))
            elif m and len(_digits(m[1])) >= (6 if anchor == "account" else 7):
                cued.append((m.start(1), anchor, m.end(1)))
    always.sort()
    starts, reach = [s for s, _, _ in always], list(accumulate((e for _, _, e in always), max))
    found = []
    for start, kind, end in cued:
        before = bisect_right(starts, start)
        if done[kind] <= start < end and not (before and reach[before - 1] > start):
            done[kind] = end
            found.append((start, kind, end))
    always += found
    return sorted(always, key=lambda s: (s[0], KINDS.index(s[1])))


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the first four kinds, a digest of their spans, and all spans.

    A span is written ``kind:start:end``; spans are joined by commas in order of their
    start, those of equal start in the order of ``KINDS``.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = anchors()
        joined = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = personal_spans(text, automaton)
                known = [s for s in spans if s[1] in ALWAYS]
                kinds = [kind for _, kind, _ in known]
                rows.append((*map(kinds.count, ALWAYS), hashlib.sha256(joined(known).encode()).hexdigest(), joined(spans)))
            result = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
            result.insert(0, "doc_id", batch["doc_id"].array)
            yield result

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return ids_and_texts(docs).mapInPandas(scan, schema)
