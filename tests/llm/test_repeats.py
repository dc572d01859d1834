"""Exact repeats of words and bytes against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from aqspark.llm import block_repeats, suffix_dedup

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_removed(sequences: list[tuple[int | None, list]], window: int) -> list[list[bool]]:
    """Mark every item covered by a window that also starts in a sequence with a smaller id."""
    order = lambda i: float("inf") if i is None else i
    first: dict = {}
    for doc_id, items in sequences:
        for at in range(len(items) - window + 1):
            key = tuple(items[at : at + window])
            first[key] = min(first.get(key, order(doc_id)), order(doc_id))
    out = []
    for doc_id, items in sequences:
        gone = [False] * len(items)
        for at in range(len(items) - window + 1):
            if first[tuple(items[at : at + window])] < order(doc_id):
                gone[at : at + window] = [True] * window
        out.append(gone)
    return out


def invented_documents(seed: int, count: int = 60) -> list[tuple[int | None, str | None]]:
    """Made-up texts with shared passages, periodic runs, copies, odd spaces and characters of several bytes."""
    rng = random.Random(seed)
    vocabulary = ["a", "is", "then", "Ünter", "été", "x\x00y", "日本語", "word", "Word", "#1", "a\x1cb", "nbsp z"]
    words = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\n", "\t\x0b"]) for _ in range(n))
    shared = [words(rng.randint(20, 120)) for _ in range(5)] + ["na " * 80, "ab" * 100]
    rows: list[tuple[int | None, str | None]] = [(None, shared[0] + "end"), (5_000_000_000, None), (7, ""), (8, " \n "), (9, shared[1]), (9, shared[1])]
    for doc_id in range(10, count):
        parts = [rng.choice(shared) if rng.random() < 0.5 else words(rng.randint(0, 60)) for _ in range(rng.randint(1, 5))]
        rows.append((doc_id, rng.choice(["", " "]) + "".join(parts)))
    rows += [(count + i, rows[12][1]) for i in range(5)]
    rng.shuffle(rows)
    return rows


def sort_key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


@pytest.mark.parametrize("seed,slab_bytes", [(1, 4_000), (2, 20_000), (3, 1 << 24)])
def test_repeated_words_match_brute_force(documents, seed, slab_bytes):
    rows = invented_documents(seed)
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    want = []
    for (doc_id, items), gone in zip(words, brute_removed(words, 50)):
        kept = " ".join(w for w, g in zip(items, gone) if not g)
        want.append((doc_id, len(items), sum(gone), kept))
    out = block_repeats.remove_repeats(documents(rows), slab_bytes=slab_bytes).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept) for r in out], key=sort_key) == sorted(want, key=sort_key)
    assert any(r.n_removed for r in out)
    assert all(sum(s.end - s.begin for s in r.removed) == r.n_removed for r in out)


@pytest.mark.parametrize("seed,slab_bytes,array_bytes", [(4, 4_000, 1 << 20), (5, 20_000, 1 << 20), (6, 1 << 24, 1 << 20), (7, 4_000, 300), (8, 20_000, 1)])
def test_repeated_bytes_match_brute_force(documents, seed, slab_bytes, array_bytes):
    rows = invented_documents(seed)
    data = [(i, list((t or "").encode())) for i, t in rows]
    want = []
    for (doc_id, items), gone in zip(data, brute_removed(data, 50)):
        spans = sum(g and not b for b, g in zip([False, *gone], gone))
        want.append((doc_id, len(items), sum(gone), spans, bytes(b for b, g in zip(items, gone) if not g)))
    out = suffix_dedup.remove_repeats(documents(rows), slab_bytes=slab_bytes, array_bytes=array_bytes).collect()
    got = [(r.doc_id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in out]
    assert sorted(got, key=sort_key) == sorted(want, key=sort_key)
    assert any(r.n_removed for r in out)


def test_a_phrase_in_differing_surroundings_is_spread_over_buckets():
    """The texts are made up: all hold one phrase that is shorter than a repeat."""
    rng = random.Random(10)
    noise = lambda: "".join(rng.choices("abcdefghijklmnop", k=40))
    texts = [f"{noise()} this phrase stands in every document {noise()}" for _ in range(2000)]
    table = pa.table({"slab": pa.array([0] * len(texts), pa.int32()), "doc_id": range(len(texts)), "text": texts})
    buckets = 16

    def by_bucket(mail):
        return [mail.filter(pc.equal(mail["target"], b)) for b in sorted(set(mail["target"].to_pylist()))]

    anchors = [suffix_dedup._repeated_anchors(t, 20_000) for t in by_bucket(suffix_dedup._send_anchors(table, 50, buckets))]
    pieces = suffix_dedup._send_pieces(table, pa.concat_tables(anchors), 50, buckets)
    sizes = [sum(map(len, t["content"].to_pylist())) for t in by_bucket(pieces)]
    assert max(sizes) < 0.2 * sum(sizes)


def test_anchors_are_dealt_evenly():
    """Ordinary text, made up: no bucket gets much more than its share."""
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioustrnl", k=rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(300)] * 2
    table = pa.table({"slab": pa.array([0] * len(texts), pa.int32()), "doc_id": range(len(texts)), "text": texts})
    sizes = [len(c) for c in suffix_dedup._send_anchors(table, 50, 64)["content"].to_pylist()]
    assert len(sizes) == 64 and max(sizes) < 2 * sum(sizes) / 64


@pytest.mark.parametrize("operator", [block_repeats.remove_repeats, suffix_dedup.remove_repeats])
@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "few words")]])
def test_little_or_no_text(documents, operator, rows):
    out = operator(documents(rows)).collect()
    assert [(r.doc_id, r.n_removed, r.removed) for r in out] == [(i, 0, []) for i, _ in rows]


def test_windows_with_equal_keys_are_told_apart_by_their_second_half():
    pairs = [(1, 5), (4, 2), (4, 6), (4, 9), (7, 1)]
    keys, checks = (np.array(c, np.uint64) for c in zip(*pairs))
    wanted = [*pairs, (4, 7), (4, 10), (7, 2), (5, 1)]
    found = block_repeats.find_pairs(keys, checks, *(np.array(c, np.uint64) for c in zip(*wanted)))
    assert found.tolist() == [0, 1, 2, 3, 4, -1, -1, -1, -1]


def test_whole_characters_leave_valid_text(documents):
    passage = "abcdefgh" * 7
    rows = [(1, f"é{passage}é"), (2, f"è{passage}ê"), (3, f"xé{passage}"[:-1] + "é")]
    out = suffix_dedup.remove_repeats(documents(rows), whole_characters=True).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in out} == {1: rows[0][1], 2: "è", 3: "xé"}
