"""Packing of documents into fixed-length token sequences.

Documents follow one another in stored order, each closed by an end token. A
sequence may end after a document or, at a small price, after a sentence;
within very long sentences also in between. Dynamic programming picks the ends
that cost least in padding and cuts together. Padding is linear in a sequence's
length, so the best earlier cut is the front of a monotone queue.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from aqspark.llm import textarrays as ta

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
TOKENIZER = "word_bpe_49k.json"

# Prices in tokens of padding.
SENTENCE_CUT = 2
INNER_CUT = 24
ANY_SEQUENCE = 8

# Sentences longer than this may be cut inside, at multiples of it.
INNER_STEP = 64

# Tokens for which ends are chosen together; the last sequence is left open for the next round.
ROUND_TOKENS = 1 << 19

# Words whose tokens a worker remembers.
REMEMBERED_WORDS = 700_000

# Words encoded together; a tokenizer spends less on one text than on as many short ones.
WORDS_AT_ONCE = 100

RESULT = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)
RESULT_ARROW = pa.schema(
    [(n, pa.binary() if n == "ids" else pa.int64()) for n in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")]
)


class Places(dict):
    """Numbers keys in the order they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


class WordTokens:
    """Tokens of texts, with every distinct word encoded once.

    The tokenizer never joins characters across white space, so a text's
    tokens are those of its words.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.places = Places()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.begins = np.zeros(1, np.int64)
        self.closes = np.zeros(0, bool)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids with end tokens, the position after each text, and the positions after its sentences."""
        if len(self.places) > REMEMBERED_WORDS:
            self.forget()
        known = len(self.places)
        split = [text.split() for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        place = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        if len(self.places) > known:
            self._learn(list(islice(self.places, known, None)))
        counts = self.begins[place + 1] - self.begins[place]
        ids = self.ids[ta.ranges(self.begins[place], counts)]
        after = np.concatenate([[0], np.cumsum(counts)])
        ends = after[np.cumsum(sizes)]
        sentences = (after[1:] + np.repeat(np.arange(len(texts)), sizes))[self.closes[place]]
        return np.insert(ids, ends, END_TOKEN), ends + np.arange(1, len(texts) + 1), sentences

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode("utf-8", "replace") for w in words]
        # The tokenizer splits where letters meet other characters: letters are one piece, letters and a sign are two.
        pieces = np.fromiter(map(_pieces, texts), np.int64, len(texts))
        counts = np.zeros(len(texts), np.int64)
        parts = [np.zeros(0, np.uint32)]
        order = [np.zeros(0, np.int64)]
        letters = np.flatnonzero(pieces)
        groups = [letters[i : i + WORDS_AT_ONCE] for i in range(0, len(letters), WORDS_AT_ONCE)]
        single = [np.flatnonzero(pieces == 0)]
        for group, ids in zip(groups, self._ids([" ".join([texts[i] for i in group]) for group in groups])):
            ends = np.flatnonzero(self.ends_word[ids])
            if len(ends) == pieces[group].sum() and ends[-1] == len(ids) - 1:
                counts[group] = np.diff(ends[np.cumsum(pieces[group]) - 1], prepend=-1)
                parts.append(ids)
                order.append(group)
            else:
                single.append(group)
        rest = np.concatenate(single)
        for i, ids in zip(rest, self._ids([texts[i] for i in rest])):
            counts[i] = len(ids)
            parts.append(ids)
        order.append(rest)
        found, order = np.concatenate(parts), np.concatenate(order)
        at = np.zeros(len(texts), np.int64)
        at[order] = np.cumsum(counts[order]) - counts[order]
        begins = self.begins[-1] + np.concatenate([[0], np.cumsum(counts)])
        while begins[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[begins[0] : begins[-1]] = found[ta.ranges(at, counts)]
        self.begins = np.concatenate([self.begins[:-1], begins])
        self.closes = np.concatenate([self.closes, np.fromiter((w[-1] in b".!?" for w in words), bool, len(words))])

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _pieces(word: str) -> int:
    """How many pieces a word is split into, or 0 if that takes a closer look."""
    word = word.lower()
    return 1 if word.isalpha() else 2 if word[-1] in ".,;:!?" and word[:-1].isalpha() else 0


@lru_cache(maxsize=1)
def open_words(path: str) -> WordTokens:
    """A worker's remembered words serve all its tasks."""
    return WordTokens(path)


def choose_cuts(places: np.ndarray, prices: np.ndarray, size: int) -> np.ndarray:
    """Indexes of the cheapest sequence ends among ``places``, the last always one of them.

    ``places`` are the positions, in order, where a sequence may end; gaps are
    at most ``size``. A sequence costs its padding up to ``size``, which is
    none when its length is a power of two, a fixed price, and its end's price.
    """
    at = np.concatenate([[0], places])
    even: dict[int, list[int]] = {}
    for length in (1 << k for k in range(size.bit_length())):
        if size // 8 <= length < size:
            before = np.searchsorted(at, at - length)
            for i in np.flatnonzero((before < len(at)) & (at[np.minimum(before, len(at) - 1)] == at - length)):
                even.setdefault(int(i), []).append(int(before[i]))
    position, price = at.tolist(), [0, *prices.tolist()]
    cost, source = [0.0] * len(position), [0] * len(position)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for i in range(1, len(position)):
        here = position[i]
        while position[queue[0][1]] < here - size:
            queue.popleft()
        value, j = queue[0]
        value += size - here
        for k in even.get(i, ()):
            if cost[k] < value:
                value, j = cost[k], k
        value += price[i] + ANY_SEQUENCE
        cost[i], source[i] = value, j
        value += here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    cuts = []
    i = len(position) - 1
    while i:
        cuts.append(i - 1)
        i = source[i]
    return np.array(cuts[::-1], np.int64)


def possible_ends(ends: np.ndarray, sentences: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a sequence may end, and what that costs: documents, sentences, and points inside long sentences."""
    places = np.union1d(ends, sentences)
    gaps = np.diff(np.concatenate([[0], places]))
    more = (gaps - 1) // step
    begins = np.repeat(places - gaps, more)
    inner = begins + step * (1 + ta.ranges(np.zeros(len(more), np.int64), more))
    every = np.union1d(places, inner)
    prices = np.where(np.isin(every, ends), 0, np.where(np.isin(every, places), SENTENCE_CUT, INNER_CUT))
    return every, prices


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, round_tokens: int = ROUND_TOKENS) -> DataFrame:
    """Lay out all documents in sequences of at most ``size`` tokens; one row per piece of a document.

    ``tokenizer`` is the path of a tokenizer file on the workers; by default it
    is taken from the folder in ``TOKENIZER_DIR``. ``start`` counts the
    document's tokens before the piece, ``offset`` the sequence's; ``ids`` are
    little-endian unsigned 32-bit numbers. An empty or NULL text is its end
    token alone. Nothing is shuffled: each input partition fills its own
    sequences in stored order, and only its last one may be much padded. Only
    ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = open_words(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
        yield from pack_stream(_encoded(batches, words), TaskContext.get().partitionId() << 33, size, round_tokens)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, RESULT)


def _encoded(batches: Iterator[pa.RecordBatch], words: WordTokens) -> Iterator[tuple]:
    for batch in batches:
        for chunk in ta.chunks(batch["text"]):
            data = chunk.data.tobytes()
            texts = [data[a:b] for a, b in zip(chunk.starts[:-1], chunk.starts[1:])]
            yield batch["doc_id"].slice(chunk.first, len(texts)).to_pylist(), *words.encode(texts)


def pack_stream(encoded: Iterator[tuple], sequence: int, size: int, round_tokens: int) -> Iterator[pa.RecordBatch]:
    """Pieces of encoded documents; sequences are numbered from ``sequence`` on."""
    ids, ends, sentences = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    names: list[int | None] = []
    done = 0  # tokens of the first document that earlier rounds have placed
    waiting, held = [], 0
    encoded = iter(encoded)
    more = True
    while more:
        item = next(encoded, None)
        more = item is not None
        if more:
            waiting.append(item)
            held += len(item[1])
            if len(ids) + held < round_tokens:
                continue
        base = len(ids)
        for doc_ids, new_ids, new_ends, new_sentences in waiting:
            names += doc_ids
            ends, sentences = np.append(ends, new_ends + base), np.append(sentences, new_sentences + base)
            base += len(new_ids)
        ids = np.concatenate([ids, *(item[1] for item in waiting)])
        waiting, held = [], 0
        if not len(ids):
            continue
        places, prices = possible_ends(ends, sentences, min(INNER_STEP, size))
        cuts = places[choose_cuts(places, prices, size)]
        if more:
            cuts = cuts[:-1]
        if not len(cuts):
            continue
        used = cuts[-1]
        begins = np.concatenate([[0], cuts[:-1]])
        piece_end = np.union1d(cuts, ends[ends <= used])
        piece = np.concatenate([[0], piece_end[:-1]])
        doc, seq = np.searchsorted(ends, piece, "right"), np.searchsorted(cuts, piece, "right")
        doc_begin = np.concatenate([[-done], ends[:-1]])
        buffers = [None, pa.py_buffer((np.append(piece, used) * 4).astype(np.int32)), pa.py_buffer(ids[:used].astype("<u4"))]
        columns = [
            pa.array(names, pa.int64()).take(pa.array(doc)),
            pa.array(piece - doc_begin[doc]),
            pa.array(piece_end - piece),
            pa.Array.from_buffers(pa.binary(), len(piece), buffers),
            pa.array((ends - doc_begin)[doc]),
            pa.array(sequence + seq),
            pa.array(piece - begins[seq]),
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=RESULT_ARROW)
        sequence += len(cuts)
        whole = int(np.searchsorted(ends, used, "right"))
        done = int(used - doc_begin[whole]) if whole < len(ends) else 0
        names, ids = names[whole:], ids[used:]
        ends, sentences = ends[whole:] - used, sentences[sentences > used] - used
