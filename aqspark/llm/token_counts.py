"""How many tokens a byte-pair tokenizer makes of each text, without making them.

A text is split into pieces (words with the space before them, numbers,
signs). Within a piece, the adjacent pair of symbols that comes first in the
tokenizer's merge list is merged until none is left. A heap hands out the next
pair and a linked list holds the symbols, so that long pieces cost little more
than their length. The count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

# How byte-level tokenizers split text.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Letters and numbers outside these blocks differ between versions of Unicode; the tokenizer itself splits such texts.
UNSETTLED = r"[^\u0000-՗ -⁯　-鿿가-힣]"

# Very long texts are split in parts of about this many characters.
PART_CHARS = 1 << 20

# Pieces whose count a worker remembers, and the longest that it does.
REMEMBERED_PIECES = 1_000_000
REMEMBERED_CHARS = 40

RESULT = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
RESULT_ARROW = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_())])


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class PairMerger(dict):
    """Maps pieces of text to their number of tokens, worked out when first asked for."""

    def __init__(self, merges: list[list[str]]):
        numbers = {symbol: number for number, symbol in enumerate(byte_symbols())}
        for left, right in merges:
            numbers.setdefault(left + right, len(numbers))
        # Pairs of symbol numbers, and results with their place in the list, are packed into one integer each.
        self.shift = len(numbers).bit_length()
        self.pairs = {
            numbers[left] << self.shift | numbers[right]: (rank, numbers[left + right]) for rank, (left, right) in reversed([*enumerate(merges)])
        }

    def __missing__(self, piece: str) -> int:
        count = self.count(piece.encode())
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = count
        return count

    def count(self, piece: bytes) -> int:
        """Pop the pair of lowest rank, leftmost first, until no pair can be merged."""
        pairs, shift = self.pairs, self.shift
        symbols = list(piece)
        size = left = len(symbols)
        heap = []
        for at in range(size - 1):
            found = pairs.get(symbols[at] << shift | symbols[at + 1])
            if found:
                heap.append((found[0], at, found[1]))
        if not heap:
            return size
        heapq.heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while heap:
            rank, at, merged = heapq.heappop(heap)
            right = after[at]
            # A pair is out of date once one of its symbols was merged with another.
            if right >= size or symbols[at] < 0 or pairs.get(symbols[at] << shift | symbols[right]) != (rank, merged):
                continue
            symbols[at], symbols[right] = merged, -1
            left -= 1
            after[at] = right = after[right]
            if right < size:
                before[right] = at
                found = pairs.get(merged << shift | symbols[right])
                if found:
                    heapq.heappush(heap, (found[0], at, found[1]))
            previous = before[at]
            if previous >= 0:
                found = pairs.get(symbols[previous] << shift | merged)
                if found:
                    heapq.heappush(heap, (found[0], previous, found[1]))
        return left


class TokenCounter:
    """Counts the tokens of texts as the tokenizer file says."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        splitter, added = rules["pre_tokenizer"] or {}, rules["added_tokens"]
        plain = rules["model"]["type"] == "BPE" and splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
        if not plain or rules["normalizer"] or any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in added):
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        merges = rules["model"]["merges"]
        self.tokens = PairMerger([m.split(" ") if isinstance(m, str) else m for m in merges])
        self.pieces = regex.compile(PIECES)
        self.unsettled = regex.compile(UNSETTLED)
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        # Strings of added tokens are one token each, wherever they stand.
        names = sorted((a["content"] for a in added), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, names)) or r"(?!)")

    def count(self, text: str) -> int:
        parts = self.added.split(text)
        return len(parts) - 1 + sum(map(self._count_part, parts))

    def _count_part(self, text: str) -> int:
        total, begin = 0, 0
        while begin < len(text):
            end = self._safe_cut(text, begin + PART_CHARS)
            if self.unsettled.search(text, begin, end):
                part = text[begin:end]
                pieces = [part[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(part)]
            else:
                pieces = self.pieces.findall(text, begin, end)
            total += sum(map(self.tokens.__getitem__, pieces))
            begin = end
        return total

    @staticmethod
    def _safe_cut(text: str, at: int) -> int:
        """The first place from ``at`` on where a single space starts a piece, or the end."""
        while 0 <= (at := text.find(" ", at)) < len(text) - 1:
            if not text[at - 1].isspace() and not text[at + 1].isspace():
                return at
            at += 1
        return len(text)


@lru_cache(maxsize=1)
def open_counter(path: str) -> TokenCounter:
    """A worker's remembered pieces serve all its tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on the workers;
    by default it is taken from the folder in ``TOKENIZER_DIR``. Added tokens
    whose strings stand in a text count once each; none are put around it. A
    NULL text is empty and has no tokens; bytes that are not UTF-8 count as
    replacement characters. Rows are counted one by one, repeated ones too, and
    nothing is shuffled. Only ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = open_counter(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
        for batch in batches:
            texts = [text.as_py() or b"" for text in batch["text"]]
            counts = [counter.count(text.decode("utf-8", "replace")) for text in texts]
            columns = [batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, schema=RESULT_ARROW)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("binary").alias("text")).mapInArrow(run, RESULT)
