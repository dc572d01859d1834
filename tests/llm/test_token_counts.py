"""Token counts against the tokenizer itself. All texts but the stored ones are made up."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from aqspark.llm import token_counts as tc

ODD = [
    "", None, " ", "  \n\t x", "<|endoftext|>", "a<|endoftext|> b  <|endoftext|><|endoftext|>", "<|endoftext", "it's I'LL we'd 'tis",
    "日本語 한국어 ١٢٣ ²½ Ⅷ", "é ́", "a b　c\x1cd\x85e\x00f", "𝄞😀👩‍👩‍👧", "՘֋ ₏\U00010940 x", "aaaa" * 5000, "=" * 3001, "ab" * 4000 + "c",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], tc.TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def expected(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_are_those_of_the_tokenizer(spark, documents, data_root, tokenizer):
    stored = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).select("doc_id", "text").collect()
    rows = [(-i, t) for i, t in enumerate(ODD, 1)] + [(None, "no id"), *map(tuple, stored), tuple(stored[0])]
    out = tc.count_tokens(documents(rows), limit=100).collect()
    want = sorted(((i, len((t or "").encode()), n := expected(tokenizer, t), n > 100) for i, t in rows), key=str)
    assert sorted(map(tuple, out), key=str) == want


def test_any_bytes_merge_as_in_the_tokenizer(path, tokenizer):
    counter, rng = tc.TokenCounter(path), random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "e", "th", "in", " ", "  ", "\n", "é", "ß", "1", "00", ".", "'s", "-", "日", "<|endoftext|>"], k=rng.randint(1, 40)))
        assert counter.count(text) == expected(tokenizer, text), text


def test_settled_characters_split_as_in_the_tokenizer(path, tokenizer):
    counter = tc.TokenCounter(path)
    for code in [*range(0x558), *range(0x2000, 0x2070), *range(0x3000, 0xA000, 7), *range(0xAC00, 0xD7A4, 97)]:
        text = f"a{chr(code)}1{chr(code)}!{chr(code)}{chr(code)} "
        assert not counter.unsettled.search(text)
        assert counter.pieces.findall(text) == [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)], hex(code)


def test_long_texts_are_cut_between_pieces(path, tokenizer, monkeypatch):
    monkeypatch.setattr(tc, "PART_CHARS", 7)
    counter, rng = tc.TokenCounter(path), random.Random(6)
    for _ in range(300):
        text = "".join(rng.choices(["word", " ", "  ", " x", "\n", "12", ".", " \n "], k=60))
        assert counter.count(text) == expected(tokenizer, text), text


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        tc.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_no_documents(documents):
    assert tc.count_tokens(documents([])).collect() == []
