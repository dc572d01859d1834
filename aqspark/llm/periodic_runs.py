"""Runs of words that repeat with a period, such as a sentence said ten times over.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, as long as it can be made. Periods are searched by size, doubling from
scale to scale. At each scale the text is cut into blocks as long as the
scale's shortest period. A sum of squared differences says where a block
occurs again among the words after it; all sums come from one convolution in
exact integers, a number-theoretic transform. Any run holds neighbouring
blocks that occur again at the same distance, and these are extended word by
word to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aqspark.llm import textarrays as ta

MIN_WORDS = 6
MIN_REPEATS = 4

# Transforms work modulo this prime, which allows lengths up to 2**30.
PRIME = np.uint64(3 * 2**30 + 1)
GENERATOR = 5

# Values transformed together.
BATCH_VALUES = 1 << 18

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
RUN_ARROW = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = f"doc_id bigint, n_words bigint, runs {RUNS}, kept string"
RESULT_ARROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN_ARROW)), ("kept", pa.string())])


@lru_cache(maxsize=128)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``, as a column."""
    prime = int(PRIME)
    step = pow(GENERATOR, (prime - 1) // size, prime)
    step = pow(step, -1, prime) if inverse else step
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), prime)) % PRIME])
    return powers[:, None]


def _wrap(values: np.ndarray) -> np.ndarray:
    """Values below twice the prime, brought below it; the smaller ones turn huge when it is taken away."""
    return np.minimum(values, values - PRIME)


def transform(columns: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every column; their length is a power of two."""
    size, count = columns.shape
    rest, values = size, columns
    while rest > 1:
        half = rest // 2
        low, high = values[:half], values[half:]
        both = np.empty((half, 2, low.shape[1]), np.uint64)
        both[:, 0] = _wrap(low + high)
        both[:, 1] = _wrap(low + PRIME - high) * _roots(rest, inverse) % PRIME
        rest, values = half, both.reshape(half, -1)
    values = values.reshape(size, count)
    return values * np.uint64(pow(size, -1, int(PRIME))) % PRIME if inverse else values


def occurrences(values: np.ndarray, length: int) -> np.ndarray:
    """For each block of ``length`` values, whether it seems to occur again ``length`` to ``2 * length - 1`` places later.

    ``values`` are below the prime. A sum of squared differences that is not 0
    modulo the prime proves a mismatch; one that is 0 may, rarely, be an accident.
    """
    blocks = len(values) // length
    padded = np.concatenate([values, np.zeros(3 * length, np.uint64)])
    begins = length * np.arange(blocks)
    own = padded[: blocks * length].reshape(blocks, length).T
    # With the blocks reversed, the convolution sums products over equal distances.
    turned = np.zeros((2 * length, blocks), np.uint64)
    turned[0] = own[0]
    turned[length + 1 :] = own[:0:-1]
    after = padded[begins + np.arange(length, 3 * length)[:, None]]
    products = transform(transform(turned) * transform(after) % PRIME, inverse=True)[:length]
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(padded * padded % PRIME)])
    there = begins + np.arange(length, 2 * length)[:, None]
    total = squares[begins + length] - squares[begins] + squares[there + length] - squares[there]
    return (total % PRIME == 2 * products % PRIME).T


def find_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Start, end and period of all runs, in rows.

    ``values`` holds stretches of the given ``sizes``, longest first, each
    followed by a value found nowhere else. Equal values are equal words.
    """
    found = np.zeros((0, 3), np.int64)
    mixed = ta.mix(values.astype(np.uint64)) % PRIME
    ends = np.cumsum(sizes + 1)
    length = 1
    while (long := int(np.count_nonzero(sizes >= MIN_REPEATS * length))):
        size = int(ends[long - 1])
        step = max(1, BATCH_VALUES // length) * length
        hits = [np.zeros((0, 2), np.int64)]
        for begin in range(0, size - length + 1, step):
            block, shift = np.nonzero(occurrences(mixed[begin : min(size, begin + step + 2 * length)], length)[: step // length])
            hits.append(np.column_stack([shift + length, block + begin // length]))
        found = np.concatenate([found, _extend(values[:size], np.concatenate(hits), length, found)])
        length *= 2
    return found


def _extend(values: np.ndarray, hits: np.ndarray, length: int, known: np.ndarray) -> np.ndarray:
    """The runs around neighbouring blocks that occur again at one distance; ``hits`` are distances and blocks."""
    hits = hits[np.lexsort((hits[:, 1], hits[:, 0]))]
    if not len(hits):
        return known[:0]
    apart = (np.diff(hits[:, 0]) != 0) | (np.diff(hits[:, 1]) != 1)
    first, last = np.flatnonzero(np.append(True, apart)), np.flatnonzero(np.append(apart, True))
    # A run of four periods matches itself over three, which hold two whole blocks.
    several = last > first
    period, begin, end = hits[first[several], 0], hits[first[several], 1] * length, (hits[last[several], 1] + 1) * length
    # What lies within a run of a shorter period is that run again.
    order = np.argsort(known[:, 0], kind="stable")
    reach = np.maximum.accumulate(np.append(0, known[order, 1]))
    fresh = reach[np.searchsorted(known[order, 0], begin, "right")] < end + period
    period, begin, end = period[fresh], begin[fresh], end[fresh]
    # The match may go on for less than a block on each side.
    low = np.maximum(begin - length + 1, 0)
    sizes = np.maximum(np.minimum(end + length - 1, len(values) - period) - low, 0)
    total = np.cumsum(sizes)
    cuts = np.searchsorted(total, np.arange(0, int(sizes.sum()) + BATCH_VALUES, BATCH_VALUES), "right")
    runs = [known[:0]]
    for a, b in zip(cuts[:-1], cuts[1:]):
        places, which = ta.ranges(low[a:b], sizes[a:b]), np.repeat(np.arange(a, b), sizes[a:b])
        same = values[places] == values[places + period[which]]
        change = np.diff(which) != 0
        opens = np.flatnonzero(same & np.append(True, change | ~same[:-1])[: len(same)])
        closes = np.flatnonzero(same & np.append(change | ~same[1:], True)[: len(same)])
        start, size, q = places[opens], closes - opens + 1, period[which[opens]]
        enough = size + q >= np.maximum(MIN_WORDS, MIN_REPEATS * q)
        runs.append(np.column_stack([start, start + size + q, q])[enough])
    return np.unique(np.concatenate(runs), axis=0)


def common_stretches(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and size of the stretches of words that may hold runs.

    Every word of a run is found at least ``MIN_REPEATS`` times in it, so
    rarer words are left out, and the same again within each stretch that
    remains. Words are counted by a few bits of their hashes; a count that is
    too high only keeps more.
    """
    at, group = np.arange(len(values)), rows
    while len(at):
        slots = ta.mix(values[at] + group.astype(np.uint64) * np.uint64(ta.BASE)) >> np.uint64(64 - max(16, len(at).bit_length() + 2))
        stay = np.bincount(slots.astype(np.int64))[slots.astype(np.int64)] >= MIN_REPEATS
        kept, group = at[stay], group[stay]
        begins = np.flatnonzero(np.append(True, (np.diff(kept) != 1) | (np.diff(group) != 0))[: len(kept)])
        sizes = np.diff(np.append(begins, len(kept)).astype(np.int64))
        long = sizes >= MIN_WORDS
        if long.all() and len(kept) == len(at):
            return kept[begins], sizes
        at, group = kept[np.repeat(long, sizes)], np.repeat(np.arange(int(long.sum())), sizes[long])
    return at, at


def runs_of_words(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Start, end and period of all runs within the rows of words, ordered by start and period."""
    begins, sizes = common_stretches(hashes, rows)
    if not len(begins):
        return np.zeros((0, 3), np.int64)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[order], sizes[order]
    offsets = np.cumsum(sizes + 1) - sizes - 1
    _, numbers = np.unique(hashes[ta.ranges(begins, sizes)], return_inverse=True)
    values = len(numbers) + np.arange(len(numbers) + len(sizes))
    values[ta.ranges(offsets, sizes)] = numbers
    runs = find_runs(values, sizes)
    stretch = np.searchsorted(offsets, runs[:, 0], "right") - 1
    runs[:, :2] += (begins - offsets)[stretch][:, None]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find every run of each text and keep only its first period.

    Returns per row ``doc_id``, ``n_words``, ``runs`` (of at least ``MIN_WORDS``
    words and ``MIN_REPEATS`` periods, each with its shortest period, ordered by
    start and period, in words) and ``kept``: the words that no run holds after
    its first period, joined by one space. Words are parted by white space and
    compared as they are. A NULL text has no words. Each row is judged on its
    own, repeated ones too, and nothing is shuffled. Only ``doc_id`` and
    ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in ta.chunks(batch["text"]):
                yield _collapse(batch["doc_id"].slice(chunk.first, len(chunk.starts) - 1), chunk)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, RESULT)


def _collapse(doc_ids: pa.Array, chunk: ta.Chunk) -> pa.RecordBatch:
    words = ta.find_words(chunk.data, chunk.starts)
    runs = runs_of_words(ta.span_hashes(chunk.data, words.begin, words.end), words.row)
    cover = np.zeros(len(words.row) + 1, np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 1], -1)
    gone = np.cumsum(cover[:-1]) > 0
    word_starts = np.searchsorted(words.row, np.arange(len(chunk.starts)))
    row = words.row[runs[:, 0]]
    parts = [runs[:, 0] - word_starts[row], runs[:, 1] - runs[:, 0], runs[:, 2]]
    found = pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], fields=list(RUN_ARROW))
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(chunk.starts))), pa.int32()), found)
    columns = [doc_ids, pa.array(np.diff(word_starts), pa.int64()), lists, ta.joined_words(chunk, words, ~gone)]
    return pa.RecordBatch.from_arrays(columns, schema=RESULT_ARROW)
