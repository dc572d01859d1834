"""Near-duplicate classes against all-pairs comparison."""

from __future__ import annotations

import os
import random
import re

import pyarrow as pa
import pytest

from aqspark.llm import jaccard_join
from aqspark.llm.components import connected
from aqspark.llm.jaccard_join import link_tile, near_duplicates

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def brute(rows):
    sets = [(i, shingle_set(t)) for i, t in rows]
    links = [(a, b) for a, x in sets for b, y in sets if a != b and x and 100 * len(x & y) >= 80 * len(x | y)]
    found = classes([i for i, _ in rows], links)
    return sorted((i, len(x), found[i]) for i, x in sets)


def invented_copies(seed):
    """Made-up texts in families of exact and edited copies, with very short ones among them."""
    rng = random.Random(seed)
    vocabulary = ["red", "Blue", "grün", "DOG", "runs", "ÀLA", "x", "tree", "of", "stone", "42", "river"]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    rows, families = [(1, None), (2, ""), (3, "\n\t")], [text(rng.choice([1, 2, 4, 5, 9, 30, 60, 200])) for _ in range(14)]
    common = text(40)
    for doc_id in range(10, 200):
        words = list(rng.choice(families))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        words += common if rng.random() < 0.1 else []
        rows.append((doc_id, rng.choice([" ", "\n", "  "]).join(words).upper() if rng.random() < 0.2 else " ".join(words)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,slab_bytes,tile_shingles", [(1, 1 << 24, 1 << 20), (2, 8_000, 500), (3, 30_000, 2_000)])
def test_components_match_all_pairs(documents, seed, slab_bytes, tile_shingles):
    rows = invented_copies(seed)
    out = near_duplicates(documents(rows), slab_bytes=slab_bytes, tile_shingles=tile_shingles).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in out) == brute(rows)


def test_short_documents_fill_tiles_by_their_number(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 20)
    rows = invented_copies(4)
    out = near_duplicates(documents(rows), tile_shingles=4_000).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in out) == brute(rows)


def test_repeated_and_missing_ids(documents):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (9, "g")]
    out = near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in out) == [(0, 0), (3, 3), (5, 3), (5, 3), (9, 9)]


def test_no_documents(documents):
    assert near_duplicates(documents([])).collect() == []


def test_long_chains_and_stars_connect(spark):
    rng = random.Random(7)
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1200)]
    links = [rng.choice([(a, b), (b, a)]) for a, b in [*chain, *star, (5, 5), (5000, 17)]]
    rng.shuffle(links)
    out = connected(spark.createDataFrame(links, "a long, b long"))
    links.remove((5, 5))
    want = classes({n for pair in links for n in pair}, links)
    assert {r.node: r.component for r in out.collect()} == want


def test_size_estimate_does_not_grow_with_rounds(spark):
    """Joins multiply Spark's size estimates; carried from round to round they would outgrow the driver's memory."""
    out = connected(spark.range(60).selectExpr("id * 7 % 61 a", "(id + 1) * 7 % 61 b"))
    assert out._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 64
    assert {(r.node, r.component) for r in out.collect()} == {(i, 0) for i in range(61)}


def test_size_estimate_of_the_groups_stays_small(documents):
    """Documents that each share most words with the next: a long way from the first to the last."""
    words = [f"w{i}" for i in range(160)]
    out = near_duplicates(documents([(i, " ".join(words[i : i + 60])) for i in range(100)]))
    assert out._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 128
    assert {r.component_id for r in out.collect()} == {0}


def test_links_that_turn_round_when_read_again(spark):
    """Tasks that run again may see their rows in another order and give a link the other way round."""

    def turn(batches):
        for batch in batches:
            a, b = batch.column(0).to_numpy(), batch.column(0).to_numpy() + 1000
            flip = [os.urandom(1)[0] % 2 for _ in a]
            pairs = [(y, x) if f else (x, y) for x, y, f in zip(a, b, flip)]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], names=["a", "b"])

    out = connected(spark.range(200).mapInArrow(turn, "a long, b long")).collect()
    assert {r.node: r.component for r in out} == {n: n % 1000 for pair in ((i, i + 1000) for i in range(200)) for n in pair}


def test_links_of_a_tile_do_not_depend_on_row_order():
    rng = random.Random(3)
    rows = [{"doc_id": i, "side": 0, "shingles": sorted({*range(40), 100 + i % 7})} for i in range(30)]
    first = link_tile(pa.Table.from_pylist(rows), 80)
    assert first.num_rows == 29
    for _ in range(5):
        rng.shuffle(rows)
        assert link_tile(pa.Table.from_pylist(rows), 80).equals(first)
