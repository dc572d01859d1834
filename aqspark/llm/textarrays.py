"""Whole Arrow text columns as NumPy byte arrays, with their words and rolling hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All hashes are 64-bit polynomials over the values,
mixed at the end; equal content always has equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are worked on in runs of rows of about this many bytes, so that the
# arrays of eight bytes per position stay in the processor's cache.
CHUNK_BYTES = 1 << 19

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_powers: dict[int, np.ndarray] = {}


class Chunk(NamedTuple):
    """Rows ``first`` up to ``first + len(starts) - 1`` of a column: their bytes and where each row starts."""

    first: int
    starts: np.ndarray
    data: np.ndarray


class Words(NamedTuple):
    """Each word's first byte, the byte after its last, and its row within the chunk."""

    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray


def chunks(column: pa.ChunkedArray | pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The column's rows in order, in chunks of about ``size`` bytes; NULL is an empty text."""
    first = 0
    for array in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        array = array.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
        raw = array.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
        row = 0
        while row < len(array):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield Chunk(first + row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]])
            row = end
        first += len(array)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(factor: int, size: int) -> np.ndarray:
    table = _powers.get(factor)
    if table is None or len(table) < size:
        table = np.full(max(size, 2 * CHUNK_BYTES), factor, dtype=np.uint64)
        table[0] = 1
        _powers[factor] = table = np.multiply.accumulate(table)
    return table


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes ``data[begin:end]`` of every span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    terms = data.astype(np.uint64)
    terms += np.uint64(1)
    terms *= _power_table(BASE, len(data))[: len(data)]
    np.cumsum(terms, out=sums[1:])
    return mix((sums[end] - sums[begin]) * _power_table(BASE_INVERSE, len(data) + 1)[begin])


def find_words(data: np.ndarray, starts: np.ndarray) -> Words:
    inside = ~IS_SPACE[data]
    if not len(data):
        return Words(*(np.zeros(0, np.int64) for _ in range(3)))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begin = np.flatnonzero(begins)
    return Words(begin, np.flatnonzero(ends) + 1, np.searchsorted(starts, begin, "right") - 1)


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    out, covered = None, 0
    block, size = values.astype(np.uint64), 1
    while True:
        shift = np.uint64(pow(BASE, size, 1 << 64))
        if width & size:
            count = len(values) - covered - size + 1
            out = block if out is None else out[:count] * shift + block[covered : covered + count]
            covered += size
            if covered == width:
                return mix(out)
        count = len(values) - 2 * size + 1
        block = block[:count] * shift + block[size : size + count]
        size *= 2


def same_row(rows: np.ndarray, width: int) -> np.ndarray:
    """Whether the ``width`` values from each position on belong to one row."""
    return rows[: max(0, len(rows) - width + 1)] == rows[width - 1 :]


def ranks_in_row(rows: np.ndarray) -> np.ndarray:
    """Each value's position within its row, from 0; equal rows must be adjacent."""
    if not len(rows):
        return np.zeros(0, np.int64)
    change = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    return np.arange(len(rows)) - np.repeat(change, np.diff(np.append(change, len(rows))))


def group_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    if not len(ordered):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``begin[i] .. begin[i] + count[i] - 1`` of all ranges, one after another."""
    total = int(count.sum())
    return np.arange(total) + np.repeat(begin - np.concatenate([[0], np.cumsum(count)[:-1]]), count) if total else np.zeros(0, np.int64)


def row_ids(table: pa.Table) -> np.ndarray:
    """The ``doc_id`` column; rows without an id count as later than all others."""
    return table["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def kept_column(chunk: Chunk, data: np.ndarray, keep: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One value per row of the chunk: its bytes where ``keep`` is set."""
    offsets = np.concatenate([[0], np.cumsum(keep)])[chunk.starts].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])]
    return pa.Array.from_buffers(kind, len(chunk.starts) - 1, buffers)


def joined_words(chunk: Chunk, words: Words, stay: np.ndarray) -> pa.Array:
    """The words that stay of each row, joined by one space."""
    data = chunk.data.copy()
    step = np.zeros(len(data) + 1, np.int8)
    step[words.begin[stay]] += 1
    step[words.end[stay]] -= 1
    keep = np.cumsum(step[:-1], dtype=np.int8) > 0
    row, end = words.row[stay], words.end[stay]
    gaps = end[:-1][row[1:] == row[:-1]]
    data[gaps] = 32
    keep[gaps] = True
    return kept_column(chunk, data, keep, pa.string())


def removed_spans(gone: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Per row the maximal runs of positions set in ``gone``, as positions within the row."""
    step = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
    opens, closes = step[:-1] == 1, step[1:] == -1
    edges = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(gone))]
    opens[edges] = gone[edges]
    closes[edges - 1] = gone[edges - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(starts, begin, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(begin - starts[row]), pa.array(end - starts[row])], ["begin", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, starts), pa.int32()), spans)


SPANS = "array<struct<begin: bigint, end: bigint>>"
SPANS_ARROW = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
