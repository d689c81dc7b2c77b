"""Adaptive arithmetic coding of token ids in independent blocks.

Every block starts with an empty model and ends with its own state written out, so
any block can be decoded alone. The model mixes three orders. The ids that last
followed the previous two ids (order 2) and the previous one (order 1) make a guess.
Order 0 counts which kinds of ids occur, where a kind is an id's magnitude with its two
next bits, and one more kind stands for a right guess. These counts are kept for each
way in which the two guesses can agree, and a step's chances mix those of its own case
with those of all cases. The bits that a kind leaves open are written as they are.

Blocks are coded side by side: each numpy operation handles one step of all blocks.
Encoder and decoder share :func:`_run`, so their models cannot drift apart.

A packed block is ``magic, number of ids, CRC-32 of the ids, data``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 4096
LARGEST_ID = 2**16 - 2
MAGIC = b"TIB2"
HEADER = struct.Struct("<4sII")
MASK, UNIT = 2**56 - 1, 2**40
SLOTS = 1024
CASES, KINDS = 4, 60
SHARE_BITS = 14
COUNT_STEP = 24
STEPS_PER_MIX = 256

_VALUES = np.arange(2**16)
_SPARE = np.maximum(np.frexp(_VALUES)[1] - 3, 0)
KIND_OF = _SPARE * 4 + (_VALUES >> _SPARE)
OPEN_BITS = np.maximum(np.arange(KINDS) // 4 - 1, 0)
FIRST_OF = (np.arange(KINDS) - 4 * OPEN_BITS) << OPEN_BITS


class _Interval:
    """One interval per block, narrowed by each coded part; 16 bits leave it once they are settled."""

    def __init__(self, blocks: int):
        self.low, self.range = np.zeros(blocks, dtype=np.int64), np.full(blocks, MASK, dtype=np.int64)

    def narrow(self, bounds: np.ndarray, place: np.ndarray) -> None:
        start = bounds[place].astype(np.int64)
        part = self.range >> SHARE_BITS
        self.low += part * start
        self.range = part * (bounds[place + 1] - start)

    def settle(self) -> None:
        while len(at := np.flatnonzero(self.range < UNIT)):
            low, span = self.low[at], self.range[at]
            crosses = (low ^ (low + span)) >= UNIT
            span = np.where(crosses, -low & (UNIT - 1), span)
            self.shift(at, low)
            self.low[at], self.range[at] = (low << 16) & MASK, span << 16


class _Encoder(_Interval):
    def __init__(self, blocks: int):
        super().__init__(blocks)
        self.units, self.written = np.zeros((blocks, BLOCK_IDS), dtype="<u2"), np.zeros(blocks, dtype=np.int64)

    def kind(self, bounds: np.ndarray, row: np.ndarray, kind: np.ndarray) -> np.ndarray:
        self.narrow(bounds.reshape(-1), row * (KINDS + 1) + kind)
        return kind

    def plain(self, value: np.ndarray, bits: np.ndarray) -> np.ndarray:
        self.range >>= bits
        self.low += self.range * value
        return value

    def shift(self, at: np.ndarray, low: np.ndarray) -> None:
        if self.written.max() + 1 >= self.units.shape[1]:
            self.units = np.pad(self.units, ((0, 0), (0, self.units.shape[1])))
        self.units[at, self.written[at]] = low >> 40
        self.written[at] += 1

    def finish(self) -> list[bytes]:
        for _ in range(4):
            self.shift(np.arange(len(self.low)), self.low)
            self.low = (self.low << 16) & MASK
        return [row[:n].tobytes() for row, n in zip(self.units, self.written)]


class _Decoder(_Interval):
    def __init__(self, blocks: list[bytes]):
        super().__init__(len(blocks))
        width = max(map(len, blocks)) // 2 + 4
        self.units = np.zeros((len(blocks), width), dtype=np.int64)
        for row, data in zip(self.units, blocks):
            row[: len(data) // 2] = np.frombuffer(data[: len(data) // 2 * 2], dtype="<u2")
        self.read = np.full(len(blocks), 3)
        first = self.units[:, 0] << 40 | self.units[:, 1] << 24 | self.units[:, 2] << 8
        self.ahead = first | self.units[:, 3] >> 8  # 56 bits are seen; the last unit is read in two parts

    def kind(self, bounds: np.ndarray, row: np.ndarray, kind: np.ndarray) -> np.ndarray:
        share = (self.ahead - self.low) // (self.range >> SHARE_BITS)
        share = np.clip(share, 0, 2**SHARE_BITS - 1).astype(np.uint16)
        kind = (bounds[row, 1:] > share[:, None]).argmax(axis=1)
        self.narrow(bounds.reshape(-1), row * (KINDS + 1) + kind)
        return kind

    def plain(self, value: np.ndarray, bits: np.ndarray) -> np.ndarray:
        self.range >>= bits
        value = np.clip((self.ahead - self.low) // self.range, 0, (1 << bits) - 1)
        self.low += self.range * value
        return value

    def shift(self, at: np.ndarray, low: np.ndarray) -> None:
        last = self.units.shape[1] - 1  # a damaged block may ask for more than it has
        nth, then = np.minimum(self.read[at], last), np.minimum(self.read[at] + 1, last)
        following = (self.units[at, nth] & 255) << 8 | self.units[at, then] >> 8
        self.read[at] += 1
        self.ahead[at] = (self.ahead[at] << 16) & MASK | following


def _mixed_bounds(seen: np.ndarray) -> np.ndarray:
    """Where each kind's share of ``2**SHARE_BITS`` begins and ends, a row for each block and case."""
    total = (seen * 4 + seen.sum(axis=1, keepdims=True)).cumsum(axis=2, dtype=np.float64)
    total *= (2**SHARE_BITS - KINDS) / total[:, :, -1:]
    bounds = np.zeros((*seen.shape[:2], KINDS + 1), dtype=np.uint16)
    bounds[:, :, 1:] = total
    bounds += np.arange(KINDS + 1, dtype=np.uint16)  # every kind keeps a share
    bounds[:, :, -1] = 2**SHARE_BITS
    return bounds.reshape(-1, KINDS + 1)


def _run(coder, blocks: int, steps: int, given: np.ndarray | None) -> np.ndarray:
    """Code ``given`` (steps x blocks) or, where it is None, decode as many ids."""
    lane = np.arange(blocks)
    slots, rows = lane * SLOTS, lane * CASES
    after_one, after_two = np.zeros(blocks * SLOTS, dtype=np.uint16), np.zeros(blocks * SLOTS, dtype=np.uint16)
    seen = np.ones((blocks, CASES, KINDS), dtype=np.int32)
    counts = seen.reshape(-1)
    one = two = kind = rest = np.zeros(blocks, dtype=np.int64)
    result = np.empty((steps, blocks), dtype=np.int32)
    for step in range(steps):
        if step % STEPS_PER_MIX == 0 or step & (step - 1) == 0:
            bounds = _mixed_bounds(seen)
        mark = one * 0x9E35
        slot_one = slots + (mark >> 5 & SLOTS - 1)
        slot_two = slots + (mark + two * 0x3C6F1 >> 5 & SLOTS - 1)
        first, second = after_one[slot_one], after_two[slot_two]
        known = second > 0
        guess = np.where(known, second, first)
        row = rows + 2 * known + (first == second)
        if given is not None:
            value = given[step] + 1
            kind = np.where(value == guess, 0, KIND_OF[value])
            rest = value - FIRST_OF[kind]
        kind = coder.kind(bounds, row, kind)
        free = OPEN_BITS[kind]
        rest = coder.plain(np.where(kind > 0, rest, 0), free)
        coder.settle()
        value = np.where(kind > 0, FIRST_OF[kind] + rest, guess)
        counts[row * KINDS + kind] += COUNT_STEP
        after_one[slot_one] = after_two[slot_two] = value
        two, one = one, value
        result[step] = value - 1
    return result


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Token ids as packed blocks of ``BLOCK_IDS`` ids, the last one shorter."""
    if not len(ids):
        return []
    if ids.min() < 0 or ids.max() > LARGEST_ID:
        raise ValueError(f"ids must be between 0 and {LARGEST_ID}")
    count = -(-len(ids) // BLOCK_IDS)
    padded = np.zeros(count * BLOCK_IDS, dtype=np.int64)
    padded[: len(ids)] = ids
    steps = min(BLOCK_IDS, len(ids))
    coder = _Encoder(count)
    _run(coder, count, steps, np.ascontiguousarray(padded.reshape(count, BLOCK_IDS).T[:steps]))
    parts = [ids[at : at + BLOCK_IDS].astype("<u4").tobytes() for at in range(0, len(ids), BLOCK_IDS)]
    return [HEADER.pack(MAGIC, len(p) // 4, zlib.crc32(p)) + data for p, data in zip(parts, coder.finish())]


def unpack_blocks(blocks: list[bytes]) -> np.ndarray:
    """The ids of packed blocks, in order; raises ``ValueError`` for a damaged block."""
    if not blocks:
        return np.zeros(0, dtype=np.uint32)
    heads = [HEADER.unpack_from(b) for b in blocks]
    if any(magic != MAGIC for magic, _, _ in heads):
        raise ValueError("not a block of token ids")
    decoder = _Decoder([b[HEADER.size :] for b in blocks])
    found = _run(decoder, len(blocks), max(n for _, n, _ in heads), None).T.astype("<u4")
    parts = [row[:n] for row, (_, n, _) in zip(found, heads)]
    for nth, (part, (_, _, crc)) in enumerate(zip(parts, heads)):
        if zlib.crc32(part.tobytes()) != crc:
            raise ValueError(f"block {nth} is damaged")
    return np.concatenate(parts)
