"""Words and word shingles of whole Arrow text columns as numpy arrays.

A word is a run of characters other than blank, tab, newline, vertical tab, form feed and carriage
return. Texts are handled as UTF-8 bytes straight from the Arrow buffers, a bounded piece of a batch at a
time, so that memory follows the piece size and not the batch; one very long text is a piece of its own.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; every temporary array is a small multiple of this.
PIECE_BYTES = 1 << 19

_BLANKS = bytes([9, 10, 11, 12, 13])
_KEEP_CASE = bytes.maketrans(_BLANKS, b" " * len(_BLANKS))
_FOLD_CASE = bytes.maketrans(_BLANKS + bytes(range(65, 91)), b" " * len(_BLANKS) + bytes(range(97, 123)))
_MASK = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_MUL_A = np.uint64(0xBF58476D1CE4E5B9)
_MUL_B = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * _MUL_A
    x = (x ^ (x >> np.uint64(27))) * _MUL_B
    return x ^ (x >> np.uint64(31))


@dataclass
class Piece:
    """Consecutive rows of a batch: their bytes, row borders and words."""

    first_row: int
    data: bytes
    borders: np.ndarray  # byte offsets of the rows in ``data``, one more than rows
    starts: np.ndarray  # byte offset of every word
    ends: np.ndarray
    row_words: np.ndarray  # index of each row's first word, one more than rows

    def __len__(self) -> int:
        return len(self.borders) - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, equal for equal words in any document."""
        data = np.frombuffer(self.data + bytes(8), dtype=np.uint8)
        eights = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
        left = self.ends - self.starts
        out = mix((eights[self.starts] & _MASK[np.minimum(left, 8)]) + _STEP * left.astype(np.uint64))
        at, rows = self.starts + 8, np.flatnonzero(left > 8)
        while len(rows):
            more = self.ends[rows] - at[rows]
            out[rows] = mix(out[rows] * _STEP + (eights[at[rows]] & _MASK[np.minimum(more, 8)]))
            at[rows] += 8
            rows = rows[more > 8]
        return out


def pieces(column: pa.Array, fold_case: bool = False, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a text column into pieces of about ``size`` bytes and find their words."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    view = memoryview(raw) if raw is not None else memoryview(b"")
    table = _FOLD_CASE if fold_case else _KEEP_CASE
    row, rows = 0, len(column)
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        data = bytes(view[offsets[row]:offsets[stop]]).translate(table)
        yield _split(row, data, offsets[row:stop + 1] - offsets[row])
        row = stop


def _split(first_row: int, data: bytes, borders: np.ndarray) -> Piece:
    letters = np.frombuffer(data, dtype=np.uint8) != 32
    begins, finishes = letters.copy(), letters.copy()
    begins[1:] &= ~letters[:-1]
    finishes[:-1] &= ~letters[1:]
    full = borders[:-1] < borders[1:]
    head, tail = borders[:-1][full], borders[1:][full] - 1
    begins[head], finishes[tail] = letters[head], letters[tail]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Piece(first_row, data, borders, starts, ends, np.searchsorted(starts, borders))


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes (runs may cross rows; callers cut them)."""
    if len(words) < n:
        return np.empty(0, dtype=np.uint64)
    out = words[:len(words) - n + 1].copy()
    for k in range(1, n):
        out = out * _STEP + words[k:len(words) - n + 1 + k]
    return mix(out)
