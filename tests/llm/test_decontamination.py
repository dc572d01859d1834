"""Benchmark leaks against a search of all windows. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from aqspark.llm import decontamination as dc


def shingle_list(text):
    words = (text or "").lower().split()
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def plain_similarity(one, other):
    common = sum((Counter(one) & Counter(other)).values())
    return common / (len(one) + len(other) - common)


def plain_leaks(docs, items):
    found = {}
    for doc_id, text in docs:
        for item_id, item in items:
            have, want = shingle_list(text), shingle_list(item)
            if have and want:
                starts = range(max(1, len(have) - len(want) + 1))
                best = max(plain_similarity(have[s : s + len(want)], want) for s in starts)
                if best >= 0.8:
                    found[doc_id, item_id] = max(best, found.get((doc_id, item_id), 0))
    return found


def invented_leaks(seed):
    """Made-up benchmark items, some planted in made-up documents with words changed, lost or added."""
    rng = random.Random(seed)
    vocabulary = [a + b for a in ("ka", "lo", "Mi", "tu", "ré") for b in ("n", "st", "x", "ver", "ou")] + ["the", "of", "a"]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, text(rng.choice([3, 5, 8, 20, 40, 60]))) for i in range(12)] + [(20, ["go"] * 15), (21, ["to", "and", "fro"] * 8)]
    docs = [(1, None), (2, ""), (3, "too few words")]
    for doc_id in range(10, 130):
        words = text(rng.randint(0, 80))
        if rng.random() < 0.7:
            leak = list(rng.choice(items)[1])
            for _ in range(rng.choice([0, 0, 1, 2])):
                at = rng.randrange(len(leak))
                leak[at : at + rng.randint(0, 1)] = text(rng.randint(0, 1))
            at = rng.randint(0, len(words))
            words[at:at] = leak
        docs.append((doc_id, rng.choice([" ", "\n", "\t "]).join(words)))
    return docs, [(i, " ".join(w)) for i, w in items] + [(30, None), (31, "")]


def test_leaks_match_a_search_of_all_windows(spark, documents):
    for seed in (1, 2):
        docs, items = invented_leaks(seed)
        table = spark.createDataFrame([(i, t, "z") for i, t in items], "item_id long, text string, source string")
        out = dc.find_leaks(documents(docs), table).collect()
        want = plain_leaks(docs, items)
        assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in out} == {k: round(v, 9) for k, v in want.items()}
        assert len(want) > 20
        texts = dict(docs)
        for r in out:
            window = " ".join((texts[r.doc_id] or "").split()[r.start_word : r.start_word + r.n_words])
            assert round(plain_similarity(shingle_list(window), shingle_list(dict(items)[r.item_id])), 9) == round(r.similarity, 9)


def test_parts_in_another_order_are_found(spark, documents):
    words = [f"w{i}" for i in range(80)]
    docs = [(1, " ".join(["x"] * 30 + words[50:] + words[:50] + ["y"] * 9)), (2, " ".join(words[40:] + ["x"] * 40 + words[:40]))]
    items = [(7, " ".join(words))]
    out = dc.find_leaks(documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in out} == plain_leaks(docs, items)
    assert [r.start_word for r in out] == [30]


def test_chosen_hashes_pass_the_bitmap_and_few_others(spark):
    hashes = spark.range(100_000).select(F.xxhash64("id").alias("h"))
    passes = dc.bitmap_test(hashes.limit(2000))
    assert hashes.limit(2000).where(~passes(F.col("h"))).count() == 0
    assert hashes.where(passes(F.col("h"))).count() < 2000 + 100


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert dc.find_leaks(documents([]), items).collect() == []
    assert dc.find_leaks(documents([(1, "one two three four five six")]), items.limit(0)).collect() == []
