"""Keys that travel through groups of slabs and buckets give the same results as those that travel directly."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from aqspark.llm import block_repeats, jaccard_join, suffix_dedup
from aqspark.llm import keyexchange as kx


def invented_documents(seed):
    """Made-up texts that share passages, with copies, empty texts and missing ids among them."""
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choices(["one", "two", "three", "four", "five", "six", "grün", "x"], k=n))
    passages = [text(70) for _ in range(4)]
    rows = [(i, f"{text(rng.randrange(60))} {rng.choice(passages)} {text(rng.randrange(60))}") for i in range(80)]
    return rows + [(100 + i, rows[i][1]) for i in range(10)] + [(200, None), (201, ""), (None, passages[0])]


@pytest.mark.parametrize("find", [jaccard_join.near_duplicates, block_repeats.remove_repeats, suffix_dedup.remove_repeats])
def test_groups_change_no_result(documents, monkeypatch, find):
    table = documents(invented_documents(1))
    direct = Counter(map(str, find(table, slab_bytes=2_000).collect()))
    monkeypatch.setattr(kx, "DIRECT_SLABS", 1)
    assert Counter(map(str, find(table, slab_bytes=2_000).collect())) == direct


def test_rows_between_groups_grow_slower_than_the_square(spark, monkeypatch):
    """Every slab writes to every bucket; each letter arrives once, and names its sender."""
    count = 60
    slabs = spark.range(count).selectExpr("cast(id as int) slab")

    def write(table):
        slab = table["slab"][0].as_py()
        return kx.mail((bucket, slab, kx.pack(np.array([slab * count + bucket]))) for bucket in range(count))

    monkeypatch.setattr(kx, "DIRECT_SLABS", 1)
    sent = kx.ask(slabs, count, write)
    rows = sent.collect()
    assert len(rows) == count * 8
    got = Counter()
    for row in rows:
        for target, sender, content in kx.opened(bytes(row.content)):
            assert target == row.target
            got[target, sender, int(kx.unpack(content)[0][0])] += 1
    assert got == Counter((b, s, s * count + b) for b in range(count) for s in range(count))
