"""Words and word sequences of whole text columns as numpy arrays.

Operators that look at every word of a corpus (repeated passages, shingle
sets, term models) work on Arrow batches inside Spark tasks.  A batch is cut
into chunks of a few megabytes, and one vectorised pass over the UTF-8 bytes
of a chunk finds all words and gives each a 64-bit hash; no Python object is
made per word.  Hashes of word sequences come from the word hashes the same
way, so their cost does not depend on the sequence length.

Hashes are the same in every process and session.  Two different texts share
one with a chance of about 2**-64, which the operators treat as never.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: Java and Python pattern of a word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def spaced() -> np.ndarray:
    """Byte table of words between ASCII white space."""
    table = np.ones(256, bool)
    table[[9, 10, 11, 12, 13, 32]] = False
    return table


def lettered(digits: bool = False) -> np.ndarray:
    """Byte table of words made of letters only (any byte beyond ASCII counts),
    or of letters and digits."""
    table = np.zeros(256, bool)
    table[ord("0") : ord("9") + 1] = digits
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = table[128:] = True
    return table


@dataclass
class Words:
    """The words of some documents: ``row`` is the document's place in the
    batch, ``start`` and ``end`` are byte places in ``data``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    data: np.ndarray
    first_row: int
    n_rows: int
    sums: np.ndarray

    def beginnings(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words longer than ``n`` bytes, and the hash of the
        first ``n`` bytes of each."""
        at = np.flatnonzero(self.end - self.start > n)
        start = self.start[at]
        return at, mixed((self.sums[start + n] - self.sums[start]) * _powers(_BASE_INVERSE, len(self.sums))[start] + np.uint64(n))

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Places where ``n`` consecutive words of one document start, and the
        hash of each such sequence."""
        size = len(self.code) - n + 1
        if size <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(self.row[:size] == self.row[n - 1 :])
        return at, run_codes(self.code, at, n)

    def bounds(self) -> np.ndarray:
        """Place of each document's first word, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(self.first_row, self.first_row + self.n_rows + 1))


@cache
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, kept by rounded-up size."""
    return _power_table(base, 1 << max(10, (size - 1).bit_length()))[:size]


def _running(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=out[1:])
    return out


def run_codes(codes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` codes from each place in ``at`` on."""
    sums = _running(codes)
    return mixed((sums[at + n] - sums[at]) * _powers(_BASE_INVERSE, len(sums))[at])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(texts: pa.Array, table: np.ndarray, lower: bool = False, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """All words of a text column, a few megabytes of documents at a time.

    ``table`` says which bytes belong to words; ``lower`` folds A-Z.  A NULL
    text has no words.  Every document is read whole, whatever its length.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    plain = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    offsets = np.frombuffer(plain.buffers()[1], np.int64)[plain.offset : plain.offset + len(plain) + 1]
    body = np.frombuffer(plain.buffers()[2], np.uint8) if plain.buffers()[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(plain):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(plain))
        yield _words(body[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], table, lower, first)
        first = last


def _words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, lower: bool, first_row: int) -> Words:
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = _running(data.astype(np.uint64) + np.uint64(1))
    code = mixed((sums[end] - sums[start]) * _powers(_BASE_INVERSE, len(sums))[start])
    row = np.searchsorted(offsets, start, "right") - 1 + first_row
    return Words(row, start, end, code, data, first_row, len(offsets) - 1, sums)
