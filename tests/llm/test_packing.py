"""Packed sequences hold every token once, and their ends cost as little as any choice."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from aqspark.llm import packing

TEXTS = ["", None, "One. Two! <|endoftext|> x<|endoftext|>y", "caf\u00e9 cafe\u0301 \u0301x", "a\u00a0b\u3000c\x1cd\x00e", "word " * 3000, "It's\n\n  ÉTÉ 123.45 日本語?", "."]


def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


def test_tokens_of_words_are_tokens_of_the_text(spark, data_root):
    texts = [r.text for r in spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).select("text").collect()]
    texts += [t or "" for t in TEXTS]
    ids, ends, _ = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)).encode([t.encode() for t in texts])
    parts = np.split(ids, ends)[:-1]
    want = tokenizer().encode_batch(texts, add_special_tokens=False)
    assert [p.tolist() for p in parts] == [[*w.ids, packing.END_TOKEN] for w in want]


@pytest.mark.parametrize("size,round_tokens", [(64, 500), (2048, 1 << 19)])
def test_pieces_restore_the_documents(documents, size, round_tokens):
    rng = random.Random(size)
    rows = list(enumerate(TEXTS)) + [(i, " ".join(rng.choice(["so", "it", "goes.", "Hm!"]) for _ in range(rng.randint(0, 400)))) for i in range(100, 160)]
    pieces = packing.pack(documents(rows), size=size, round_tokens=round_tokens).collect()
    known = tokenizer()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in rows:
        parts = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in parts), "<u4").tolist()
        assert ids == [*known.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
        assert [p.start for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    padding = []
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        total = sum(p.length for p in parts)
        assert total <= size
        padding.append(0 if total & (total - 1) == 0 else size - total)
    assert sum(sorted(padding)[:-4]) <= 0.03 * sum(p.length for p in pieces)


def test_cuts_cost_as_little_as_any_choice():
    rng = random.Random(3)
    size = 16
    for _ in range(200):
        places = np.cumsum([rng.randint(1, 9) for _ in range(rng.randint(1, 25))])
        prices = np.array([rng.choice([0, 2, 24]) for _ in places])

        def price(begin, end, of):
            length = end - begin
            return (0 if length in (2, 4, 8, 16) else size - length) + of + packing.ANY_SEQUENCE

        best = {0: 0}
        for end, of in zip(places.tolist(), prices.tolist()):
            best[end] = min(c + price(b, end, of) for b, c in best.items() if end - b <= size)
        cuts = packing.choose_cuts(places, prices, size)
        begins = [0, *places[cuts][:-1].tolist()]
        assert cuts[-1] == len(places) - 1
        assert sum(price(b, e, p) for b, e, p in zip(begins, places[cuts].tolist(), prices[cuts].tolist())) == best[int(places[-1])]


def test_no_documents(documents):
    assert packing.pack(documents([])).collect() == []
