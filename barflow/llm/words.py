"""Words, word hashes and rolling n-gram hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than the ASCII white space ``\\x09`` to ``\\x0D`` and ``\\x20``.  Word hashes are
64-bit polynomials over randomly valued bytes, window hashes are 64-bit polynomials over word hashes; both pass
through a final mixing step.  Every function works on all words of a batch at once, and ``pieces`` bounds how
much text is in work at a time, so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
#: Byte tables that a text can be read through: A-Z in lower case, and also with ASCII punctuation as white space.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
TERMS = LOWER.copy()
TERMS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32

_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = 0xD6E8FEB86659FD95
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(pow(_BASE, -1, 1 << 64), _BLOCK)
_BYTE = np.random.default_rng(20).integers(1, _MASK, 256, np.uint64, endpoint=True)
_BYTE[WHITE] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``max_bytes`` of text each; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, upto - at)
            at = upto


class Words:
    """Where the words of a text column lie: ``start``, ``end`` (bytes in ``data``) and ``row`` of each word."""

    def __init__(self, texts: pa.Array, table: np.ndarray | None = None):
        texts = pc.fill_null(texts, "")
        wide = pa.types.is_large_string(texts.type)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        first, last = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
        self.data = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
        if table is not None:
            self.data = table[self.data]
        self.offsets = offsets - first if len(texts) else np.zeros(1, np.int64)
        solid = ~WHITE[self.data]
        begins, stops = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        stops[:-1] &= ~solid[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(solid))]  # texts follow each other directly
        begins[cuts] = solid[cuts]
        stops[cuts - 1] = solid[cuts - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.start, self.offsets)  # word index at which each text begins, and the end
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(len(texts)), self.count)

    def beginnings(self, length: int) -> np.ndarray:
        """A 64-bit hash of the first ``length`` bytes of each word; a shorter word counts as it is."""
        out = np.zeros(len(self.start), np.uint64)
        for i in range(length):
            at = self.start + i
            inside = at < self.end
            out[inside] += _BYTE[self.data[at[inside]]] * _UP[i]
        return mix(out + np.uint64(length))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self.start), np.uint64)
        at, n = 0, len(out)
        while at < n:
            origin = self.start[at]
            upto = int(np.searchsorted(self.end, origin + _BLOCK, "right"))
            if upto <= at:  # one word longer than a block
                total = 0
                for p in range(int(origin), int(self.end[at]), _BLOCK):
                    part = _BYTE[self.data[p:min(p + _BLOCK, self.end[at])]]
                    total += int((part * _UP[:len(part)]).sum(dtype=np.uint64)) * pow(_BASE, p - int(origin), 1 << 64)
                out[at] = total & _MASK
                at += 1
                continue
            block = _BYTE[self.data[origin:self.end[upto - 1]]]
            block *= _UP[:len(block)]
            begins = self.start[at:upto] - origin
            out[at:upto] = np.add.reduceat(block, begins) * _DOWN[begins]
            at = upto
        return mix(out)


_STEPS: dict[str, np.ndarray] = {"up": _powers(_STEP, 1 << 16), "down": _powers(pow(_STEP, -1, 1 << 64), 1 << 16)}


def _steps(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > len(_STEPS["up"]):
        size = 1 << int(n).bit_length()
        _STEPS["up"], _STEPS["down"] = _powers(_STEP, size), _powers(pow(_STEP, -1, 1 << 64), size)
    return _STEPS["up"][:n], _STEPS["down"][:n]


def prefix_sums(hashes: np.ndarray) -> np.ndarray:
    """Running polynomial sums over word hashes, one longer than the input; input of ``window_hashes``."""
    up, _ = _steps(len(hashes))
    out = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up, out=out[1:])
    return out


def window_hashes(sums: np.ndarray, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
    """A hash of the ``width`` words from each start; the windows must lie inside one text."""
    _, down = _steps(len(sums))
    return mix((sums[starts + width] - sums[starts]) * down[starts])


def window_starts(words: Words, width: int) -> np.ndarray:
    """Word indexes at which ``width`` words of the same text begin."""
    room = np.maximum(words.count - width + 1, 0)
    ends = np.cumsum(room)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.first[:-1] - (ends - room), room)
