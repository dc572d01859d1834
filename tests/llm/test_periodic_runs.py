"""Runs of repeating words against a plain search. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from aqspark.llm import periodic_runs as pr


def plain_runs(words):
    found, best = [], {}
    for period in range(1, len(words) // pr.MIN_REPEATS + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - begin + period >= max(pr.MIN_WORDS, pr.MIN_REPEATS * period) and end > begin:
                best.setdefault((begin, end + period), period)
            begin = end + 1
    for (begin, end), period in best.items():
        found.append((begin, end - begin, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def invented_words(rng):
    words = []
    while len(words) < rng.choice([0, 3, 10, 60, 400]):
        alphabet = rng.choice(["a", "ab", "abcdefgh", [f"w{i}" for i in range(500)]])
        part = rng.choices(alphabet, k=rng.choice([1, 2, 3, 5, 8, 13, 40]))
        words += part * rng.choice([1, 1, 2, 3, 4, 5, 9]) + part[: rng.randrange(len(part))]
    return words


def check(documents, rows):
    out = {r.doc_id: r for r in pr.collapse_runs(documents(rows)).collect()}
    assert len(out) == len(rows)
    for doc_id, text in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        assert [tuple(r) for r in out[doc_id].runs] == runs, doc_id
        assert out[doc_id].n_words == len(words)
        assert out[doc_id].kept == plain_collapse(words, runs)


def test_runs_match_a_plain_search(documents):
    rng = random.Random(1)
    check(documents, [(i, rng.choice([" ", "\n", " \t"]).join(invented_words(rng))) for i in range(300)])


def test_odd_texts(documents):
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [None, "", "  \n", "a", "a a a a a", "a a a a a a", "é é é é é é è", "a b a b a b a", "a b a b a b a b", "x " * 3000,
             "0 0 0 0 0 0 0 1 " * 40 + "0 " * 90 + "1 " + "0 " * 77, " ".join(fibonacci[-1]), " ".join(bin(i).count("1") % 2 * "o" + "x" for i in range(1024))]
    check(documents, list(enumerate(texts)))


def test_long_texts_with_long_periods(documents):
    rng = random.Random(2)
    part = [f"w{rng.randrange(900)}" for _ in range(70_000)]
    words = ["start", *part * 4, *part[:11], "end"]
    row = pr.collapse_runs(documents([(1, " ".join(words))])).first()
    assert (1, 4 * 70_000 + 11, 70_000) in [tuple(r) for r in row.runs]


@pytest.mark.parametrize("length", [1, 2, 8, 64])
def test_transform_finds_equal_blocks(length):
    values = np.random.default_rng(length).integers(0, 3, 700).astype(np.uint64) * np.uint64(1_500_000_000)
    values = np.concatenate([values, np.tile(values[: length + length // 2], 4)])
    padded = [*values.tolist(), *[0] * 3 * length]
    want = [[padded[b : b + length] == padded[b + d : b + d + length] for d in range(length, 2 * length)] for b in range(0, len(values) - length + 1, length)]
    assert pr.occurrences(values, length).tolist() == want


def test_no_documents(documents):
    assert pr.collapse_runs(documents([])).collect() == []
