"""Nodes of shared openings against a plain tree. All conversations are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from aqspark.llm import prefix_trie as pt

TURNS = "conv_id long, turn int, role string, text string, depth string, head int"


def plain_nodes(chats):
    members = {}
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        inner = [below(c) for c in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(leaves for leaves, _ in inner) or 1, own + sum(saved for _, saved in inner)

    rows = []
    for node, ids in members.items():
        ends = ",".join(map(str, sorted(i for i in ids if len(chats[i]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children.get(node, [])), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def invented_chats(seed, count):
    rng = random.Random(seed)
    turns = [(r, t) for r in ("user", "assistant") for t in ("", "hi", "é𝄞", "a longer text")]
    chats = {}
    for conv_id in rng.sample(range(20_000), count):
        old = rng.choice(list(chats.values())) if chats and rng.random() < 0.8 else []
        chats[conv_id] = old[: rng.randint(0, len(old))] + rng.choices(turns, k=rng.choice([0, 0, 1, 2, 6]))
    return chats


def build(spark, chats, **sizes):
    rows = [(c, i, *turn, "x", 1) for c, turns in chats.items() for i, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    return sorted(map(tuple, pt.build(spark.createDataFrame(rows, TURNS), everyone, **sizes).collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("sizes", [{}, {"container_turns": 40, "shard_turns": 300}, {"container_turns": 1, "shard_turns": 1000}])
def test_nodes_are_those_of_a_plain_tree(spark, sizes):
    chats = invented_chats(3, 300)
    assert build(spark, chats, **sizes) == plain_nodes(chats)


def test_long_common_openings_burst_at_once(spark):
    opening = [("user", f"step {i}") for i in range(200)]
    chats = {i: opening + [("user", str(i % 7))] * (i % 3) for i in range(60)}
    assert build(spark, chats, container_turns=500) == plain_nodes(chats)


def test_nulls_ties_and_conversations_without_turns(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (1, 5, None, None), (2, 1, "user", "a"), (2, 2, "user", "b"), (None, 1, "user", "a"), (2, 3, "", "")]
    rows += [(3, 1, "user", "x"), (3, 1, "user", "y"), (4, 1, "user", "y"), (4, 1, "user", "x")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)
    out = {(r.conv_id, r.depth): r for r in pt.build(turns, spark.createDataFrame([(9,), (1,)], "conv_id long")).collect()}
    assert out[1, 3].n_convs == 2 and out[3, 2].n_convs == 2
    assert out[1, 0].n_convs == 5 and out[1, 0].ends_sha256 == hashlib.sha256(b"9").hexdigest()


def test_many_copies_are_hashed_in_order(spark):
    ids = spark.range(0, 30_000, 2).select(F.col("id").alias("conv_id"))
    turns = ids.select("conv_id", F.lit(1).alias("turn"), F.lit("user").alias("role"), F.lit("same").alias("text"))
    root, node = sorted(pt.build(turns).collect(), key=lambda r: r.depth)
    assert node.ends_sha256 == hashlib.sha256(",".join(map(str, range(0, 30_000, 2))).encode()).hexdigest()
    assert (root.saved_tokens, root.n_convs, root.n_children, root.n_leaves) == (4 * 14_999, 15_000, 1, 1)


def test_no_conversations(spark):
    assert pt.build(spark.createDataFrame([], TURNS)).collect() == []
