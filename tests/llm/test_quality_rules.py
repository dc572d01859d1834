"""Text statistics against plain Python, and learned rules on held-out documents."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from aqspark.llm import quality_rules as qr

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    triples = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside),
        len(lines), sum("A" <= c <= "Z" for c in text),
    )


def test_statistics_match_plain_python(spark, documents, data_root):
    texts = [r.text for r in spark.read.parquet(str(data_root / "odd" / "documents.parquet")).select("text").limit(300).collect()]
    texts += [None, "", "\n", "a\n\na\n a\na", "x x x x", "x y z\nx y z", "é\u2028|é\x0b<日本>\r\na\r\na", "a\nb\n", "\na", "one two " * 500]
    out = qr.with_statistics(documents(list(enumerate(texts))), "n_words").select("doc_id", "n_words.*").collect()
    assert {r.doc_id: tuple(r)[1:] for r in out} == {i: plain_statistics(t) for i, t in enumerate(texts)}


def test_rules_judge_held_out_documents(spark, data_root):
    folder = data_root / "sf0.1"
    docs, labels = (spark.read.parquet(str(folder / f"{t}.parquet")) for t in ("documents", "labels"))
    rules = qr.learn_rules(docs, labels.where("doc_id % 2 = 0"))
    unseen = qr.judge(docs, rules).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not quality_check.base_failed")
    table = unseen.select("quality", "quality_check.kept").toPandas()
    good, kept = table["quality"] == 1, table["kept"]
    assert rules and (kept[good]).mean() > 0.98 and (~kept[~good]).mean() > 0.8


def test_covering_finds_a_conjunction():
    rng = np.random.default_rng(1)
    features = {"a": rng.random(3000), "b": rng.random(3000), "noise": rng.random(3000)}
    bad = (features["a"] > 0.7) & (features["b"] <= 0.4)
    rules = qr.cover(features, bad, 0.9)
    found = np.any([qr.matches(features, r) for r in rules], axis=0)
    assert (found == bad).mean() > 0.97


def test_without_labels_or_documents(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents([(1, "fine words here " + " ".join(map(str, range(60)))), (2, "short"), (3, None)])
    assert qr.learn_rules(docs, labels) == []
    out = qr.judge(docs, []).select("doc_id", "quality_check.base_failed", "quality_check.kept", "source").collect()
    assert [tuple(r) for r in out] == [(1, False, True, "y"), (2, True, False, "y"), (3, True, False, "y")]
    assert qr.judge(docs.limit(0), []).collect() == []
