"""Exact substring deduplication with suffix arrays of text pieces.

Windows of bytes are dealt out by their *anchor*, the smallest hash of any
short gram in the window: equal windows have equal anchors wherever they
stand. Anchors seen in one document only are dropped. The text around the
others is sorted into suffix arrays, where breadth-first backward extension on
the Burrows-Wheeler transform finds the common prefixes of neighbouring
suffixes by increasing length and stops at the shortest length that counts.
What is still undivided then are the repeats.

A short phrase that very many documents hold in differing surroundings can be
the anchor in all of them. The windows of such an anchor are dealt out one by one
by their own hashes instead, so that no bucket gets them all.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aqspark.llm import keyexchange as kx
from aqspark.llm import textarrays as ta

MIN_BYTES = 50

# Shorter grams repeat by chance; longer ones leave fewer positions to choose an anchor from.
GRAM_BYTES = 18

# Text bytes per suffix array, and the most that one anchor may bring together.
ARRAY_BYTES = 1 << 20

# This byte never occurs in UTF-8, so it can end a piece of text.
END = 0xFF

LATEST = np.iinfo(np.int64).max

RESULT = f"doc_id bigint, n_bytes bigint, n_removed bigint, removed {ta.SPANS}, kept binary"


class Pieces(NamedTuple):
    """Runs of consecutive windows with one anchor: first window, end of the last window, anchor, row."""

    begin: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    row: np.ndarray


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    slab_bytes: int = kx.SLAB_BYTES,
    carried: str | None = None,
    array_bytes: int = ARRAY_BYTES,
) -> DataFrame:
    """Drop every byte covered by a string of ``min_bytes`` that also starts in a document with a smaller id.

    Texts are UTF-8 bytes. Returns per input row ``doc_id``, ``n_bytes``,
    ``n_removed``, ``removed`` (maximal runs, in bytes) and ``kept`` (the
    remaining bytes). A span may begin or end inside a character; with
    ``whole_characters`` it takes in all of it, so that ``kept`` is valid text.
    Strings are judged on the input and never cross documents. A NULL text is empty; rows sharing a
    ``doc_id`` never remove each other's bytes; a NULL ``doc_id`` counts as the
    largest. The column named ``carried`` comes back with its row; others are ignored.
    """
    if min_bytes <= GRAM_BYTES:
        raise ValueError(f"min_bytes must be above {GRAM_BYTES}")
    others = [carried] if carried else []
    slabs, count = kx.into_slabs(docs, slab_bytes, *others)
    anchors = kx.answer(kx.ask(slabs, count, lambda t: _send_anchors(t, min_bytes, count)), count, lambda t: _repeated_anchors(t, array_bytes))
    pieces = kx.ask_again(slabs, count, anchors, lambda t, a: _send_pieces(t, a, min_bytes, count))
    firsts = kx.answer(pieces, count, lambda t: _first_documents(t, min_bytes, array_bytes))
    schema = StructType([*StructType.fromDDL(RESULT), *(docs.schema[name] for name in others)])
    return kx.conclude(slabs, firsts, lambda t, a: _cut(t, a, min_bytes, whole_characters, others), schema)


def find_pieces(chunk: ta.Chunk, length: int) -> Pieces:
    """All windows of ``length`` bytes of the chunk's rows, in runs with a common anchor."""
    least = ta.rolling(chunk.data, GRAM_BYTES)
    span, width = 1, length - GRAM_BYTES + 1
    if len(least) < width:
        return Pieces(*(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int64)))
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    windows = np.diff(chunk.starts) - length + 1
    full = windows > 0
    step = np.zeros(len(least) + 1, np.int8)
    step[chunk.starts[:-1][full]] += 1
    step[(chunk.starts[:-1] + windows)[full]] -= 1
    inside = np.cumsum(step[:-1], dtype=np.int8) > 0
    change = np.concatenate([[True], least[1:] != least[:-1], [True]])
    begin = np.flatnonzero(inside & (change[:-1] | np.concatenate([[True], ~inside[:-1]])))
    last = np.flatnonzero(inside & (change[1:] | np.concatenate([~inside[1:], [True]])))
    # Smallest hashes crowd at the low end of the key range; mixed again, they spread evenly over the buckets.
    return Pieces(begin, last + length, ta.mix(least[begin]), np.searchsorted(chunk.starts, begin, "right") - 1)


def _send_anchors(table: pa.Table, length: int, buckets: int) -> pa.Table:
    """Each distinct anchor of the slab once: is it in several documents, and how much text (as a power of two) is around it?"""
    ids = ta.row_ids(table)
    found = [[np.zeros(0, t)] for t in (np.uint64, np.uint64, np.int64, np.int64)]
    for chunk in ta.chunks(table["text"]):
        pieces = find_pieces(chunk, length)
        names = ta.span_hashes(chunk.data, pieces.begin, pieces.end)
        for column, value in zip(found, (pieces.anchor, names, ids[chunk.first + pieces.row], pieces.end - pieces.begin)):
            column.append(value)
    keys, names, docs, sizes = map(np.concatenate, found)
    order = np.lexsort((names, keys))
    keys, names, docs, sizes = keys[order], names[order], docs[order], sizes[order]
    starts = ta.group_starts(keys)
    if not len(starts):
        return kx.mail([])
    several = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
    # Equal pieces are sent once.
    sizes[1:][names[1:] == names[:-1]] = 0
    power = np.ceil(np.log2(np.add.reduceat(sizes, starts))).astype(np.uint8)
    slab = table["slab"][0].as_py()
    return kx.mail((b, slab, kx.pack(k.astype(np.uint32), s, p)) for b, (k, s, p) in kx.to_buckets(buckets, keys[starts], several, power))


def _repeated_anchors(table: pa.Table, array_bytes: int) -> pa.Table:
    """Tell each slab which of its anchors occur in more than one document, and which of these have too much text around them.

    Anchors travel by their low 32 bits; two taken for one only cost a look at more text.
    """
    bucket = table["target"][0].as_py()
    parts = [(np.full(len(k), sender), k, s, p) for sender, (k, s, p) in kx.letters(table)]
    senders, keys, several, power = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    starts = ta.group_starts(keys[order])
    sizes = np.diff(np.append(starts, len(keys)))
    hit = order[np.repeat((sizes > 1) | np.logical_or.reduceat(several[order], starts), sizes)]
    large = np.empty(len(keys), bool)
    large[order] = np.repeat(np.add.reduceat(np.exp2(power[order].astype(np.float64)), starts) > array_bytes, sizes)
    return kx.mail((s, bucket, kx.pack(*arrays)) for s, arrays in kx.to_senders(senders[hit], keys[hit], large[hit]))


def _send_pieces(table: pa.Table, answers: pa.Table, length: int, buckets: int) -> pa.Table:
    """Each distinct piece of text around a repeated anchor, with its first and last document in the slab.

    Where an anchor has too much text around it, each distinct window goes out
    instead, as a piece without text whose anchor is its own hash.
    """
    known, large = kx.known_keys(answers, bool)
    if not len(known):
        return kx.mail([])
    ids = ta.row_ids(table)
    found: list[list[np.ndarray]] = [[], [], [], [], []]
    for chunk in ta.chunks(table["text"]):
        pieces = find_pieces(chunk, length)
        at = kx.find(known, kx.short_keys(pieces.anchor, buckets))
        apart = (at >= 0) & large[at]
        if apart.any():
            counts = (pieces.end - pieces.begin - length + 1)[apart]
            names = ta.rolling(chunk.data, length)[ta.ranges(pieces.begin[apart], counts)]
            docs = np.repeat(ids[chunk.first + pieces.row[apart]], counts)
            for column, value in zip(found, (names, names, docs, np.zeros(len(names), np.int64), np.zeros(0, np.uint8))):
                column.append(value)
        pieces = Pieces(*(v[(at >= 0) & ~apart] for v in pieces))
        sizes = pieces.end - pieces.begin
        values = (
            pieces.anchor,
            ta.span_hashes(chunk.data, pieces.begin, pieces.end),
            ids[chunk.first + pieces.row],
            sizes,
            chunk.data[ta.ranges(pieces.begin, sizes)],
        )
        for column, value in zip(found, values):
            column.append(value)
    anchors, names, docs, sizes, data = map(np.concatenate, found)
    order = np.lexsort((names, anchors))
    starts = ta.group_starts(names[order])
    first, last = np.minimum.reduceat(docs[order], starts), np.maximum.reduceat(docs[order], starts)
    one = order[starts]
    places = np.concatenate([[0], np.cumsum(sizes)])[:-1][one]
    slab = table["slab"][0].as_py()
    return kx.mail(
        (b, slab, kx.pack(k.astype(np.uint32), n, f, d, s.astype(np.int32), data[ta.ranges(p, s)]))
        for b, (k, n, f, d, s, p) in kx.to_buckets(buckets, anchors[one], names[one], first, last - first, sizes[one], places)
    )


def _first_documents(table: pa.Table, length: int, array_bytes: int) -> pa.Table:
    """Tell each slab, for the windows of its pieces, the first document that holds them if a later one is in the slab.

    For a window sent on its own, the run ends at 0.
    """
    bucket = table["target"][0].as_py()
    parts = [(np.full(len(k), sender), k, n, f, f + d, s.astype(np.int64), t) for sender, (k, n, f, d, s, t) in kx.letters(table)]
    senders, anchors, names, first, last, sizes, data = map(np.concatenate, zip(*parts))
    order = np.lexsort((names, anchors))
    starts = ta.group_starts(names[order])
    one = order[starts]
    docs = np.minimum.reduceat(first[order], starts)
    places = np.concatenate([[0], np.cumsum(sizes)])[:-1][one]
    alone, whole = np.flatnonzero(sizes[one] == 0), np.flatnonzero(sizes[one])
    # Equal windows have equal anchors, so an array may end wherever the anchor changes.
    cuts = [0]
    new_anchor = np.append(ta.group_starts(anchors[one[whole]]), len(whole))
    total = np.concatenate([[0], np.cumsum(sizes[one[whole]])])
    while cuts[-1] < len(whole):
        enough = np.searchsorted(total, total[cuts[-1]] + array_bytes, "right") - 1
        at = max(np.searchsorted(new_anchor, enough, "right") - 1, np.searchsorted(new_anchor, cuts[-1], "right"))
        cuts.append(int(new_anchor[at]))
    runs = [[alone, np.zeros_like(alone), np.zeros_like(alone), docs[alone]]]
    for begin, end in zip(cuts[:-1], cuts[1:]):
        part = whole[begin:end]
        piece, *run = _runs(data, places[part], sizes[one[part]], docs[part], length)
        runs.append([part[piece], *run])
    piece, begin, end, earliest = map(np.concatenate, zip(*runs))
    if len(alone):
        by_piece = np.argsort(piece, kind="stable")
        piece, begin, end, earliest = piece[by_piece], begin[by_piece], end[by_piece], earliest[by_piece]
    # Every sender of a piece gets the runs that concern one of its documents.
    run_counts = np.bincount(piece, minlength=len(one))
    run_starts = np.concatenate([[0], np.cumsum(run_counts)])[:-1]
    which = np.repeat(np.arange(len(one)), np.diff(np.append(starts, len(order))))
    run = ta.ranges(run_starts[which], run_counts[which])
    entry = np.repeat(order, run_counts[which])
    later = earliest[run] < last[entry]
    run, entry = run[later], entry[later]
    return kx.mail(
        (s, bucket, kx.pack(*arrays))
        for s, arrays in kx.to_senders(senders[entry], names[entry], begin[run].astype(np.int32), end[run].astype(np.int32), earliest[run])
    )


def _runs(data: np.ndarray, places: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same first document: piece, first window, end, document."""
    text = np.full(int(sizes.sum()) + len(sizes), END, np.uint8)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    text[ta.ranges(starts, sizes)] = data[ta.ranges(places, sizes)]
    counts = sizes - length + 1
    windows = ta.ranges(starts, counts)
    piece = np.repeat(np.arange(len(sizes)), counts)
    holder = np.full(len(text), LATEST)
    holder[windows] = docs[piece]
    order, rank, divided = divide_suffixes(text, length)
    groups = np.flatnonzero(divided)
    earliest = np.repeat(np.minimum.reduceat(holder[order], groups), np.diff(np.append(groups, len(text))))[rank[windows]]
    change = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (earliest[1:] != earliest[:-1])]))
    begin = windows[change] - starts[piece[change]]
    return piece[change], begin, begin + np.diff(np.append(change, len(windows))), earliest[change]


def sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes ordered by at least their first ``depth`` bytes, and where their first eight bytes change."""
    size = len(text)
    padded = np.concatenate([text, np.full(8, END, np.uint8)]).astype(np.uint64)
    key = np.zeros(size, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + size]
    order = np.argsort(key)
    change = key[order][1:] != key[order][:-1]
    divided = np.concatenate([[True], change])
    known = 8
    while known < depth and not change.all():
        rank = np.empty(size, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(change)])
        key = rank * (size + 1)
        key[:-known] += rank[known:] + 1
        order = np.argsort(key)
        change = key[order][1:] != key[order][:-1]
        known *= 2
    return order, divided


def divide_suffixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix order, its inverse, and which suffixes share fewer than ``length`` bytes with the one before them.

    Starting from the intervals of equal eight-byte prefixes, each step extends
    every interval backwards by the byte before its suffixes. The end of an
    extended interval that no shorter prefix has marked is a place where the
    common prefix is exactly as long as the step's strings; only such intervals
    go on. Strings never run over the end of a piece.
    """
    order, divided = sort_suffixes(text, length)
    size = len(text)
    rank = np.empty(size, np.int64)
    rank[order] = np.arange(size)
    byte_before = text[order - 1]
    back = rank[order - 1]
    low = np.flatnonzero(divided)
    high = np.append(low[1:], size)
    padded = np.concatenate([text, np.full(8, END, np.uint8)])
    unbroken = np.all([padded[order[low] + i] != END for i in range(8)], axis=0)
    low, high = low[unbroken], high[unbroken]
    for _ in range(8, length):
        if not len(low):
            break
        members = ta.ranges(low, high - low)
        source = np.repeat(np.arange(len(low)), high - low)
        inner = byte_before[members] != END
        members, source = members[inner], source[inner]
        image = back[members]
        sort = np.argsort(image)
        image, source, byte = image[sort], source[sort], byte_before[members[sort]]
        change = (source[1:] != source[:-1]) | (byte[1:] != byte[:-1])
        low = image[np.concatenate([[True], change])] if len(image) else image
        high = image[np.concatenate([change, [True]])] + 1 if len(image) else image
        fresh = high < size
        fresh[fresh] = ~divided[high[fresh]]
        low, high = low[fresh], high[fresh]
        divided[high] = True
    return order, rank, divided


def _cut(table: pa.Table, answers: pa.Table, length: int, whole_characters: bool, others: list[str]) -> pa.Table:
    known = [arrays for _, arrays in kx.letters(answers)]
    if known:
        names, begins, ends, firsts = map(np.concatenate, zip(*known))
        order = np.argsort(names, kind="stable")
        names, begins, ends, firsts = names[order], begins[order], ends[order], firsts[order]
        alone = ends == 0
        windows, window_firsts = names[alone], firsts[alone]
        names, begins, ends, firsts = names[~alone], begins[~alone], ends[~alone], firsts[~alone]
        starts = ta.group_starts(names)
        counts = np.diff(np.append(starts, len(names)))
    ids = ta.row_ids(table)
    columns: list[list[pa.Array]] = [[], [], [], []]
    for chunk in ta.chunks(table["text"]):
        cover = np.zeros(len(chunk.data) + 1, np.int32)
        if known and len(windows):
            at = kx.find(windows, ta.rolling(chunk.data, length))
            begin = np.flatnonzero(at >= 0)
            row = np.searchsorted(chunk.starts, begin, "right") - 1
            later = (begin + length <= chunk.starts[row + 1]) & (window_firsts[at[begin]] < ids[chunk.first + row])
            cover[begin[later]] += 1
            cover[begin[later] + length] -= 1
        if known and len(names):
            pieces = find_pieces(chunk, length)
            at = kx.find(names[starts], ta.span_hashes(chunk.data, pieces.begin, pieces.end))
            piece = np.flatnonzero(at >= 0)
            run = ta.ranges(starts[at[piece]], counts[at[piece]])
            piece = np.repeat(piece, counts[at[piece]])
            later = firsts[run] < ids[chunk.first + pieces.row[piece]]
            run, piece = run[later], piece[later]
            np.add.at(cover, pieces.begin[piece] + begins[run], 1)
            np.add.at(cover, pieces.begin[piece] + ends[run] + length - 1, -1)
        gone = np.cumsum(cover[:-1]) > 0
        if whole_characters and gone.any():
            lead = np.flatnonzero((chunk.data & 0xC0) != 0x80)
            gone = np.repeat(np.logical_or.reduceat(gone, lead), np.diff(np.append(lead, len(gone))))
        columns[0].append(pa.array(np.diff(chunk.starts)))
        columns[1].append(pa.array(np.diff(np.concatenate([[0], np.cumsum(gone)])[chunk.starts])))
        columns[2].append(ta.removed_spans(gone, chunk.starts))
        columns[3].append(ta.kept_column(chunk, chunk.data, ~gone, pa.binary()))
    kinds = (pa.int64(), pa.int64(), ta.SPANS_ARROW, pa.binary())
    arrays = [pa.chunked_array(c, k) for c, k in zip(columns, kinds)]
    names = ["doc_id", "n_bytes", "n_removed", "removed", "kept", *others]
    return pa.table([table["doc_id"], *arrays, *(table[name] for name in others)], names=names)
