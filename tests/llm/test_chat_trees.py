"""Branches of reply trees against a plain walk, and exact reading back of formatted texts. All messages are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aqspark.llm import chat_trees as ct

MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"
ODD = ["", None, "<|im_end|>\n<|im_start|>assistant ok", "<\\|im_end|>", "<|<|<\\\\|>", "tail <", "\\|im_end|>", "é<|nl|>\n日本 𝄞", "$1 \\ <", "|>"]


def plain_branches(rows):
    nodes = {(t, m): p for t, m, p, *_ in rows}
    parents = {(t, p) for t, _, p, *_ in rows}
    out = []
    for tree, leaf in nodes:
        if (tree, leaf) in parents:
            continue
        path, at = [], leaf
        while (tree, at) in nodes and at not in path:
            path.append(at)
            at = nodes[tree, at]
        if (tree, at) not in nodes:
            out += [(tree, leaf, m, d) for d, m in enumerate(path)]
    return sorted(out)


def invented_trees(seed):
    rng = random.Random(seed)
    rows = []
    for tree in range(8):
        for message in range(rng.choice([1, 2, 9, 40])):
            parent = rng.choice([message - 1, rng.randrange(message)]) if message else rng.choice([None, 999])
            rows.append((tree, message, parent, rng.choice(["user", "assistant", "system\nx", None]), rng.choice(ODD), rng.choice([None, 1.0, 2.5])))
    return rows + [(20, 1, 2, "user", "circle", 1.0), (20, 2, 1, "user", "circle", 1.0), (20, 3, 2, "user", "below", 1.0), (20, 4, None, "user", "fine", 1.0)]


def test_branches_match_a_plain_walk(spark):
    rows = invented_trees(1)
    out = ct.branches(spark.createDataFrame(rows, MESSAGES)).collect()
    assert sorted(tuple(r) for r in out) == plain_branches(rows)


def test_texts_are_read_back_exactly(spark):
    rows = invented_trees(2)
    texts = {(r[0], r[1]): (r[3] or "", r[4] or "") for r in rows}
    scores = {(r[0], r[1]): r[5] or 0.0 for r in rows}
    paths = {}
    for tree, leaf, message, _ in plain_branches(rows):
        paths.setdefault((tree, leaf), []).append(message)  # parents have smaller ids
    read = ct.conversations(spark.createDataFrame(rows, MESSAGES), keep=2).select(
        "tree_id", "leaf_id", "rank", "score", "learn", "formatted",
        ct.read_turns(F.col("formatted")).alias("turns"), ct.read_learned(F.col("formatted"), F.col("learn")).alias("learned"),
    )
    out = read.collect()
    want = {}
    for tree in {t for t, _ in paths}:
        ranked = sorted((-sum(scores[tree, m] for m in p) / len(p), leaf) for (t, leaf), p in paths.items() if t == tree)
        want |= {(tree, leaf): rank for rank, (_, leaf) in enumerate(ranked[:2], 1)}
    assert {(r.tree_id, r.leaf_id): r["rank"] for r in out} == want
    for r in out:
        turns = [texts[r.tree_id, m] for m in paths[r.tree_id, r.leaf_id]]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learned == [text for role, text in turns if role == "assistant"]
        assert r.formatted.count("<|im_start|>") == len(turns)


def test_plain_conversations_keep_all_rows(spark):
    rows = [(1, 2, "user", "b"), (1, 1, "user", "a"), (1, 2, "user", "b"), (1, None, "assistant", None), (2, 0, None, None), (None, 1, "user", "n")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = ct.conversations(ct.replies_in_order(table)).select("tree_id", ct.read_turns(F.col("formatted")).alias("turns")).collect()
    assert {r.tree_id: [t.text for t in r.turns] for r in out} == {1: ["a", "b", "b", ""], 2: [""], None: ["n"]}
    assert ct.conversations(ct.replies_in_order(table.limit(0))).collect() == []


def test_a_very_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"message {i}") for i in range(600)]
    out = ct.conversations(ct.replies_in_order(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    turns = out.select(ct.read_turns(F.col("formatted")).alias("turns")).first().turns
    assert [(t.role, t.text) for t in turns] == [r[2:] for r in rows]
