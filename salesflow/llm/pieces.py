"""SentencePiece encoding and decoding with a streaming Viterbi search.

The vocabulary is one trained by merging pairs (BPE), so the right pieces are
those that its merges leave. They can be found from left to right: the encoding
of a prefix ends in exactly one piece, and a piece may follow another only if
merging both texts again leaves the same two. For each position the search keeps
the start of its last piece, that is, one backpointer. A piece has a largest
length, so only the last few positions can still be continued; as soon as the
paths of all of them run through one boundary, the pieces before it are final and
are given out. What is held in memory is that window, however long the text.

No piece reaches over a space into the next word, so every path passes there and
words can be encoded one by one; each task remembers those it has seen.

Edge cases: a NULL text counts as empty and has no pieces. Characters outside the
vocabulary become bytes. Decoding gives back the text exactly, except that the
character U+2581, which stands for a space in the vocabulary, comes back as a
space. Repeated rows are encoded alike; an empty table gives an empty result. Only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from salesflow.llm.text import ids_and_texts

SPACE = "▁"
REMEMBERED_WORDS = 300_000
REMEMBERED_PAIRS = 1_000_000


class Pieces:
    """A vocabulary of merged pieces with its search."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts: list[bytes] = []
        self.ids: dict[str, int] = {}
        self.ranks: dict[str, float] = {}
        self.byte_ids = [0] * 256
        for nth in range(processor.get_piece_size()):
            piece = processor.id_to_piece(nth)
            if processor.is_byte(nth):
                self.byte_ids[int(piece[1:-1], 16)] = nth
                self.texts.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(nth) or processor.is_unknown(nth):
                self.texts.append(b"")
            else:
                self.ids[piece] = nth
                self.ranks[piece] = processor.get_score(nth)
                self.texts.append(piece.replace(SPACE, " ").encode())
        self.longest = max(map(len, self.ids))
        self.longest_run = max((len(p) for p in self.ids if not p.strip(SPACE)), default=1)
        endings: dict[str, set[int]] = {}
        for piece in self.ids:
            endings.setdefault(piece[-3:], {1, 2}).add(len(piece))
        self._lengths = {end: tuple(sorted(found, reverse=True)) for end, found in endings.items() if len(end) == 3}
        self._cut = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self._follows: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes] = {}  # recent words; those of the generation before are in _remembered
        self._remembered: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces that merging leaves of a short text: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, before: str, piece: str) -> bool:
        if len(self._follows) >= REMEMBERED_PAIRS:
            self._follows.clear()
        answer = self._follows[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return answer

    def search(self, stream: str) -> Iterator[str]:
        """Pieces of a text that has a space only at its start, given out as soon as they are final."""
        ids, follows, lengths, shortest = self.ids, self._follows, self._lengths, (2, 1)
        text, starts = "", [0]  # the window, and for each position in it the start of its last piece
        before_window, size = "", 4 * self.longest
        for at in range(0, len(stream), size):
            end, text = len(text), text + stream[at : at + size]
            while end < len(text):
                end += 1
                for length in lengths.get(text[end - 3 : end], shortest) if end > 2 else shortest:
                    start = end - length
                    if start < 0:
                        continue
                    piece = text[start:end]
                    if length == 1 or piece in ids:
                        before = text[starts[start] : start] if start else before_window
                        valid = follows.get((before, piece))
                        if valid or (valid is None and self._may_follow(before, piece)):
                            starts.append(start)
                            break
            if at + size >= len(stream):
                break
            alive = set(range(end - self.longest + 1, end + 1))  # where a later piece can still begin
            while len(alive) > 1:  # their paths meet where one position is left
                last = max(alive)
                alive.remove(last)
                alive.add(starts[last])
            boundary = alive.pop()
            final = self._path(text, starts, boundary)
            yield from final
            before_window = final[-1] if final else before_window
            text, starts = text[boundary:], [0, *(s - boundary for s in starts[boundary + 1 :])]
        yield from self._path(text, starts, len(text))

    @staticmethod
    def _path(text: str, starts: list[int], end: int) -> list[str]:
        found = []
        while end:
            found.append(text[starts[end] : end])
            end = starts[end]
        return found[::-1]

    def _word(self, word: str) -> array:
        """Ids of one word with the spaces before it."""
        rest = word.lstrip(SPACE)
        run = len(word) - len(rest)
        found = list(self.search(SPACE + rest if run else rest)) if rest else []
        if found and found[0] == SPACE:
            found = found[1:]
        elif found and run:
            run -= 1
        full, part = divmod(run, self.longest_run)  # merges of spaces come last and go from left to right
        ids = array("i", [self.ids[SPACE * self.longest_run]] * full + ([self.ids[SPACE * part]] if part else []))
        for piece in found:
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass")])
        return ids

    def encode(self, text: str) -> array:
        """Piece ids of a whole text."""
        ids, known = array("i"), self._known
        if not text:
            return ids
        for word in self._cut.findall(SPACE + text.replace(" ", SPACE)):
            found = known.get(word)
            if found is None:
                found = self._remembered.get(word)
                if found is None:
                    found = self._word(word).tobytes()
                if len(word) <= 64:
                    known[word] = found
                    if len(known) >= REMEMBERED_WORDS:
                        self._remembered, known = known, {}
                        self._known = known
            ids.frombytes(found)
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids; the space that encoding puts in front is taken off."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def loaded(model: bytes) -> Pieces:
    """The vocabulary of a model file's bytes, kept for the later tasks of a worker."""
    return Pieces(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_pieces``, the piece ``ids``, and whether they decode to the same text.

    The model file is read once here and sent to the tasks.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                flat, ends, restored = array("i"), [0], []
                for text in part["text"].to_pylist():
                    ids = pieces.encode(text)
                    flat.extend(ids)
                    ends.append(len(flat))
                    restored.append(pieces.decode(ids) == text)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, dtype=np.int32)))
                counts = pa.array(np.diff(ends), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], counts, lists, pa.array(restored, pa.bool_())],
                    ["doc_id", "n_pieces", "ids", "restored"],
                )

    return ids_and_texts(docs).mapInArrow(encode, "doc_id long, n_pieces long, ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` from rows of ``doc_id`` and piece ``ids``; NULL ids give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(read_model(model_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model.value)
        for batch in batches:
            texts = [pieces.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
