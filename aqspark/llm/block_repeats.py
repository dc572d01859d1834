"""Removal of passages that repeat across documents, found by fixed blocks of words.

Every document is cut into non-overlapping reference blocks of half a window.
Any window of words holds at least one whole block of the document it came
from, so probing the blocks with every rolling span of the same length finds
each repeat. Around the hits, spans grow to whole windows that also start in an
earlier document; consecutive ones make up the maximal exact repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aqspark.llm import keyexchange as kx
from aqspark.llm import textarrays as ta

WINDOW_WORDS = 50

INDEXED, SEVERAL = np.uint8(1), np.uint8(2)

RESULT = f"doc_id bigint, n_words bigint, n_removed bigint, removed {ta.SPANS}, kept string"


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, slab_bytes: int = kx.SLAB_BYTES) -> DataFrame:
    """Drop every word covered by a ``window`` that also starts in a document with a smaller id.

    Returns per input row ``doc_id``, ``n_words``, ``n_removed``, ``removed``
    (maximal runs, in words) and ``kept`` (the other words joined by one
    space). Windows are judged on the input and never cross documents. A NULL
    text has no words; rows sharing a ``doc_id`` never remove each other's
    words; a NULL ``doc_id`` counts as the largest. Other columns are ignored.
    """
    slabs, count = kx.into_slabs(docs, slab_bytes)
    block = (window + 1) // 2
    blocks = kx.answer(kx.ask(slabs, count, lambda t: _send_blocks(t, block, count)), count, _repeated_blocks)
    windows = kx.ask_again(slabs, count, blocks, lambda t, a: _send_windows(t, a, block, window, count))
    return kx.conclude(slabs, kx.answer(windows, count, _first_documents), lambda t, a: _cut(t, a, window), RESULT)


def _order(keys: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal 128-bit values together, and where each of them starts in it."""
    order = np.lexsort((checks, keys))
    return order, np.union1d(ta.group_starts(keys[order]), ta.group_starts(checks[order]))


def find_pairs(keys: np.ndarray, checks: np.ndarray, wanted: np.ndarray, wanted_checks: np.ndarray) -> np.ndarray:
    """The index of each wanted pair among the ordered pairs of ``keys`` and ``checks``, or -1."""
    at = kx.find(keys, wanted)
    other = np.flatnonzero(at >= 0)
    while len(other := other[checks[at[other]] != wanted_checks[other]]):
        after = np.minimum(at[other] + 1, len(keys) - 1)
        more = (after > at[other]) & (keys[after] == wanted[other])
        at[other] = np.where(more, after, -1)
        other = other[more]
    return at


def _window_hashes(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """128 bits for every window, from the 64-bit hashes of its words.

    Among 10^13 windows, the odds that two different ones agree are below one
    in a trillion, unless they differ only in words whose hashes are equal.
    """
    return ta.rolling(hashes, window), ta.rolling(ta.mix(~hashes), window)


def _hashed_words(chunk: ta.Chunk) -> tuple[ta.Words, np.ndarray]:
    words = ta.find_words(chunk.data, chunk.starts)
    return words, ta.span_hashes(chunk.data, words.begin, words.end)


def _send_blocks(table: pa.Table, block: int, buckets: int) -> pa.Table:
    """Each distinct rolling block of the slab once: is it a reference block, is it in several documents?"""
    ids = ta.row_ids(table)
    keys, docs, marks = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint8)]
    for chunk in ta.chunks(table["text"]):
        words, hashes = _hashed_words(chunk)
        whole = np.flatnonzero(ta.same_row(words.row, block))
        keys.append(ta.rolling(hashes, block)[whole])
        docs.append(ids[chunk.first + words.row[whole]])
        marks.append((ta.ranks_in_row(words.row)[whole] % block == 0).astype(np.uint8) * INDEXED)
    keys, docs, marks = map(np.concatenate, (keys, docs, marks))
    order = np.argsort(keys)
    keys, docs, marks = keys[order], docs[order], marks[order]
    starts = ta.group_starts(keys)
    if len(starts):
        several = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
        marks = np.maximum.reduceat(marks, starts) | several * SEVERAL
    slab = table["slab"][0].as_py()
    return kx.mail((b, slab, kx.pack(k.astype(np.uint32), m)) for b, (k, m) in kx.to_buckets(buckets, keys[starts], marks))


def _repeated_blocks(table: pa.Table) -> pa.Table:
    """Tell each slab which of its keys are reference blocks somewhere and occur in more than one document.

    Keys travel by their low 32 bits; a false match only costs a look at one more window.
    """
    bucket = table["target"][0].as_py()
    parts = [(np.full(len(k), sender), k, m) for sender, (k, m) in kx.letters(table)]
    senders, keys, marks = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    starts = ta.group_starts(keys[order])
    sizes = np.diff(np.append(starts, len(keys)))
    marks = np.bitwise_or.reduceat(marks[order], starts)
    repeated = ((sizes > 1) | (marks & SEVERAL > 0)) & (marks & INDEXED > 0)
    hit = order[np.repeat(repeated, sizes)]
    return kx.mail((s, bucket, kx.pack(k)) for s, (k,) in kx.to_senders(senders[hit], keys[hit]))


def _send_windows(table: pa.Table, answers: pa.Table, block: int, window: int, buckets: int) -> pa.Table:
    """Each distinct whole window around a repeated block, with its first and last document in the slab."""
    (known,) = kx.known_keys(answers)
    ids = ta.row_ids(table)
    keys, checks, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in ta.chunks(table["text"]) if len(known) else ():
        words, hashes = _hashed_words(chunk)
        hits = kx.find(known, kx.short_keys(ta.rolling(hashes, block), buckets)) >= 0
        before = np.concatenate([[0], np.cumsum(hits)])
        whole = ta.same_row(words.row, window)
        start = np.flatnonzero(whole)
        start = start[before[start + window - block + 1] > before[start]]
        if len(start):
            key, check = _window_hashes(hashes, window)
            keys.append(key[start])
            checks.append(check[start])
            docs.append(ids[chunk.first + words.row[start]])
    keys, checks, docs = map(np.concatenate, (keys, checks, docs))
    order, starts = _order(keys, checks)
    keys, checks, docs = keys[order], checks[order], docs[order]
    if not len(starts):
        return kx.mail([])
    first, last = np.minimum.reduceat(docs, starts), np.maximum.reduceat(docs, starts)
    slab = table["slab"][0].as_py()
    return kx.mail((b, slab, kx.pack(*arrays)) for b, arrays in kx.to_buckets(buckets, keys[starts], checks[starts], first, last - first))


def _first_documents(table: pa.Table) -> pa.Table:
    """Tell each slab the first document of every window that a later document of the slab repeats."""
    bucket = table["target"][0].as_py()
    parts = [(np.full(len(k), sender), k, c, f, f + d) for sender, (k, c, f, d) in kx.letters(table)]
    senders, keys, checks, first, last = map(np.concatenate, zip(*parts))
    order, starts = _order(keys, checks)
    sizes = np.diff(np.append(starts, len(keys)))
    earliest = np.repeat(np.minimum.reduceat(first[order], starts), sizes)
    later = earliest < last[order]
    hit = order[later]
    return kx.mail((s, bucket, kx.pack(*a)) for s, a in kx.to_senders(senders[hit], keys[hit], checks[hit], earliest[later]))


def _cut(table: pa.Table, answers: pa.Table, window: int) -> pa.Table:
    known = [arrays for _, arrays in kx.letters(answers)]
    keys, checks, first = map(np.concatenate, zip(*known)) if known else [np.zeros(0, np.uint64)] * 3
    ids = ta.row_ids(table)
    columns: list[list[pa.Array]] = [[], [], [], []]
    for chunk in ta.chunks(table["text"]):
        words, hashes = _hashed_words(chunk)
        rows = len(chunk.starts) - 1
        cover = np.zeros(len(words.row) + 1, np.int64)
        if len(keys):
            start = np.flatnonzero(ta.same_row(words.row, window))
            at = find_pairs(keys, checks, *(h[start] for h in _window_hashes(hashes, window)))
            start = start[(at >= 0) & (first[at] < ids[chunk.first + words.row[start]])]
            cover[start] += 1
            cover[start + window] -= 1
        gone = np.cumsum(cover[:-1]) > 0
        word_starts = np.searchsorted(words.row, np.arange(rows + 1))
        columns[0].append(pa.array(np.diff(word_starts)))
        columns[1].append(pa.array(np.diff(np.concatenate([[0], np.cumsum(gone)])[word_starts])))
        columns[2].append(ta.removed_spans(gone, word_starts))
        columns[3].append(ta.joined_words(chunk, words, ~gone))
    kinds = (pa.int64(), pa.int64(), ta.SPANS_ARROW, pa.string())
    arrays = [pa.chunked_array(c, k) for c, k in zip(columns, kinds)]
    return pa.table([table["doc_id"], *arrays], names=["doc_id", "n_words", "n_removed", "removed", "kept"])
