"""Secret scan: fixed patterns, and strings that compression finds novel.

Patterns find credentials of a known form. Beyond them, every long unbroken string
that stands near a word such as ``token`` or ``bearer`` is measured by compression:
zstandard, primed with a dictionary of usual identifiers, compresses the text
around the candidate with and without it. The bytes that the candidate adds, per
character, tell how new it is. Names, paths and words that the context repeats
add little; random keys add nearly their full entropy and are reported.

Edge cases: a NULL text counts as empty and has no spans. Spans are code-point
offsets, end exclusive, so texts of any length and alphabet work. Each row is
scanned on its own; repeated rows give equal results, and an empty table gives
an empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame

from salesflow.llm.text import ids_and_texts

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
NAMES = ("passw", "secret", "token", "api_key", "apikey")

#: Words near which a novel string is suspicious.
SENSITIVE = (
    r"(?:credential|private[ _-]?key|access[ _-]?key|client[ _-]?key|api[ _-]?key|bearer|authorization|auth|signature"
    r"|passphrase|password|passwd|secret|token)"
)
SENSITIVE_NAMES = ("credential", "key", "bearer", "auth", "signature", "passphrase", "passw", "secret", "token")
NAMED = re.compile(SENSITIVE, re.ASCII | re.IGNORECASE)
REACH = 24
LONGEST_NAME = 13
NAMED_BEFORE = re.compile(rf"{SENSITIVE}.{{0,{REACH}}}\Z", re.ASCII | re.IGNORECASE | re.DOTALL)
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: The last line of a wrapped key may be short.
LAST_LINE = re.compile(r"(?:\s|\\[rn])+[A-Za-z0-9+/]{1,19}={0,2}(?=(?:\s|\\[rn])+-----END)")

#: Usual identifiers and code, for the compressor to know beforehand.
IDENTIFIERS = (
    " authorization bearer credentials private_key access_key client_key signature passphrase username "
    "configuration environment application development production localhost example placeholder changeme "
    "import export function return const public static class string boolean number undefined response request "
    "https://www.example.com/index.html http://localhost:8080/api/v1/users ABCDEFGHIJKLMNOPQRSTUVWXYZ "
    "abcdefghijklmnopqrstuvwxyz 0123456789 your_access_key_here xxxxxxxxxxxxxxxx 0000000000000000 "
).encode()
CONTEXT = 200
MIN_BYTES_PER_CHAR = 0.62


class Novelty:
    """Marginal compressed size of a string in its surroundings, in bytes per character."""

    def __init__(self, identifiers: bytes = IDENTIFIERS):
        primed = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False)

    def __call__(self, before: str, candidate: str, after: str) -> float:
        size = lambda text: len(self._compressor.compress(text.encode("utf-8", "surrogatepass")))
        around = f"{before} {after}"
        return (size(f"{around} {candidate}") - size(around)) / max(1, len(candidate))


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """Spans of the fixed patterns as (start, kind, end), by start and then assign, access, hex."""
    folded = text.lower()
    spans = []
    if any(name in folded for name in NAMES):
        spans += [(m.start(), "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), "access", m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), "hex", m.end()) for m in HEX_RUN.finditer(text)]
    order = {"assign": 0, "access": 1, "hex": 2}
    return sorted(spans, key=lambda s: (s[0], order[s[1]]))


def novel_spans(text: str, known: list[tuple[int, str, int]], novelty: Novelty) -> list[tuple[int, str, int]]:
    """Incompressible strings in a sensitive context that no span of ``known`` touches.

    The context is a sensitive word shortly before the string, or in the name that it
    is assigned to. A secret found is context for what follows it, so all
    lines of a wrapped key and all parts of a dotted token are looked at.
    """
    folded = text.lower()
    if not any(name in folded for name in SENSITIVE_NAMES):
        return []
    found, last = [], -REACH - 1
    for m in UNBROKEN.finditer(text):
        start, end = m.span()
        near = start - last <= REACH or NAMED_BEFORE.search(text, max(0, start - REACH - LONGEST_NAME), start)
        name, _, value = m[0].partition("=")
        if len(value) >= 20 and NAMED.search(name):
            start, near = end - len(value), True
        if not near:
            continue
        if any(s < end and start < e for s, _, e in known):
            last = end
            continue
        if novelty(text[max(0, start - CONTEXT) : start], text[start:end], text[end : end + CONTEXT]) >= MIN_BYTES_PER_CHAR:
            tail = LAST_LINE.match(text, end)
            last = tail.end() if tail else end
            found.append((start, "novel", last))
    return found


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts per pattern, a digest of the pattern spans, and all spans.

    A span is written ``kind:start:end``; spans are joined by commas in order
    of their start, those of equal start as assign, access, hex, novel.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        novelty = Novelty()
        joined = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                known = pattern_spans(text)
                kinds = [kind for _, kind, _ in known]
                every = sorted(known + novel_spans(text, known, novelty), key=lambda s: s[0])
                digest = hashlib.sha256(joined(known).encode()).hexdigest()
                rows.append((*map(kinds.count, ("assign", "access", "hex")), digest, joined(every)))
            names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
            result = pd.DataFrame(rows, columns=names)
            result.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield result

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return ids_and_texts(docs).mapInPandas(scan, schema)
