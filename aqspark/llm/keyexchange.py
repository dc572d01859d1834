"""Questions about 64-bit keys of a whole collection, asked and answered in packed arrays.

Finding text that repeats anywhere in a collection means matching billions of
keys. One row per key would make the shuffle several times larger than the
text. Here the documents lie in *slabs* of bounded size; each slab sends every
key bucket one row with all its keys of that bucket, and the bucket sends each
slab one row back with what it found. A key that occurs in a third of all
documents is a single entry of each slab.

With very many slabs such rows would hold only a few keys each, and their
number would grow with the square of the text. Then slabs and buckets form
groups: a row goes to a whole group, and one task for each pair of groups sorts
the keys out.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aqspark.llm.textarrays import group_starts

# Text bytes per slab, and so roughly what one task holds at a time.
SLAB_BYTES = 8 << 20

# Up to this many slabs (128 GB of text), rows between slabs and buckets go directly. Keys travel
# twice through groups, which only pays once a direct row would hold less than a few hundred bytes.
DIRECT_SLABS = 1 << 14

# A row between slabs and buckets: where it goes, where it comes from, and packed arrays.
MAIL = "target int, sender int, content binary"
MAIL_ARROW = pa.schema([("target", pa.int32()), ("sender", pa.int32()), ("content", pa.binary())])

# The sender of rows that hold the rows of several senders, and what stands before each of these: target, sender, length.
SEVERAL = -1
HEAD = struct.Struct("<iiq")


def pack(*arrays: np.ndarray) -> bytes:
    """One-dimensional arrays as bytes: for each its type, length and values."""
    parts = []
    for array in arrays:
        parts += [array.dtype.str[1:].encode().ljust(4), len(array).to_bytes(8, "little"), array.tobytes()]
    return b"".join(parts)


def unpack(content: bytes) -> list[np.ndarray]:
    arrays, at = [], 0
    while at < len(content):
        kind = np.dtype(content[at : at + 4].decode().strip())
        length = int.from_bytes(content[at + 4 : at + 12], "little")
        arrays.append(np.frombuffer(content, kind, length, at + 12))
        at += 12 + length * kind.itemsize
    return arrays


def into_slabs(docs: DataFrame, slab_bytes: int = SLAB_BYTES, *others: str) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and the columns ``others`` with a ``slab`` number, and how many slabs (and key buckets) there are.

    One pass over the text column measures its size, so that slabs stay as
    small on a large collection as on a small one.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-size // slab_bytes))
    # Documents without an id are spread by their text.
    slab = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(count)).cast("int")
    return docs.select(slab.alias("slab"), F.col("doc_id").cast("long").alias("doc_id"), "text", *others), count


def mail(rows: Iterable[tuple[int, int, bytes]]) -> pa.Table:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, MAIL_ARROW.types)], schema=MAIL_ARROW)


@lru_cache(1)
def bucket_edges(buckets: int) -> np.ndarray:
    """The smallest key of each bucket; buckets are equal ranges of keys, so keys in order are in bucket order."""
    return np.array([-(-(b << 64) // buckets) for b in range(buckets)], dtype=np.uint64)


def to_buckets(buckets: int, keys: np.ndarray, *values: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Split arrays that are ordered by ``keys`` into each bucket's part; empty parts are left out."""
    cuts = np.append(np.searchsorted(keys, bucket_edges(buckets)), len(keys))
    for bucket in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[bucket], cuts[bucket + 1])
        yield int(bucket), [keys[part], *(v[part] for v in values)]


def to_senders(senders: np.ndarray, *values: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Split arrays by the sender each entry goes back to, keeping their order."""
    order = np.argsort(senders, kind="stable")
    cuts = np.append(group_starts(senders[order]), len(order))
    for begin, end in zip(cuts[:-1], cuts[1:]):
        yield int(senders[order[begin]]), [v[order[begin:end]] for v in values]


def short_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket number and low 32 bits of each key: what is known of keys that were sent by their low bits."""
    bucket = np.searchsorted(bucket_edges(buckets), keys, "right") - 1
    return (bucket.astype(np.uint64) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def known_keys(answers: pa.Table, *more: type) -> list[np.ndarray]:
    """Short keys from the low bits that buckets sent back, in order, and the arrays of the types ``more`` sent with them."""
    parts = [((np.uint64(bucket) << np.uint64(32)) | low, *rest) for bucket, (low, *rest) in letters(answers)]
    return [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, t) for t in (np.uint64, *more)]


def find(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index in the ordered array ``known`` of each wanted key, or -1."""
    found = np.full(len(wanted), -1, dtype=np.int64)
    if len(known):
        # Most keys are unknown; a bitmap of the keys' low bits rejects them quickly.
        mask = np.uint64((1 << max(16, int(len(known)).bit_length() + 3)) - 1)
        seen = np.zeros(int(mask) + 1, dtype=bool)
        seen[known & mask] = True
        maybe = np.flatnonzero(seen[wanted & mask])
        at = np.minimum(np.searchsorted(known, wanted[maybe]), len(known) - 1)
        hit = known[at] == wanted[maybe]
        found[maybe[hit]] = at[hit]
    return found


def letters(table: pa.Table) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sender and arrays of each row, in the senders' order."""
    rows = []
    for sender, content in zip(table["sender"].to_pylist(), table["content"].to_pylist()):
        rows += [(s, c) for _, s, c in opened(content)] if sender == SEVERAL else [(sender, content)]
    return ((sender, unpack(content)) for sender, content in sorted(rows, key=lambda r: r[0]))


def opened(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Target, sender and content of each row that a row of several holds."""
    at = 0
    while at < len(content):
        target, sender, length = HEAD.unpack_from(content, at)
        at += HEAD.size + length
        yield target, sender, content[at - length : at]


def _joined(rows: Iterable[tuple[int, int, int, bytes]]) -> Iterator[tuple[int, bytes]]:
    """Rows of ``(place, target, sender, content)`` as one row of several for each place."""
    parts: dict[int, list[bytes]] = {}
    for place, target, sender, content in rows:
        parts.setdefault(place, []).extend((HEAD.pack(target, sender, len(content)), content))
    return ((place, b"".join(part)) for place, part in parts.items())


def _to_groups(table: pa.Table, side: int) -> pa.Table:
    """One sender's rows, put together by the group of ``side`` neighbours that their targets belong to."""
    if side == 1 or not len(table):
        return table
    group = table["sender"][0].as_py() // side
    rows = zip(*(table[name].to_pylist() for name in MAIL_ARROW.names))
    return mail((place, group, content) for place, content in _joined((target // side, target, *rest) for target, *rest in rows))


def _sort_out(table: pa.Table) -> pa.Table:
    """The rows from one group to another, put together by target."""
    rows = (row for content in table["content"].to_pylist() for row in opened(content))
    return mail((target, SEVERAL, content) for target, content in _joined((target, target, *rest) for target, *rest in rows))


def _side(slabs: int) -> int:
    """How many neighbours form a group: with the square root of all, each pair of groups exchanges about one slab's keys."""
    return 1 if slabs <= DIRECT_SLABS else math.isqrt(slabs - 1) + 1


def _delivered(sent: DataFrame, side: int) -> DataFrame:
    return sent if side == 1 else sent.groupBy("target", "sender").applyInArrow(_sort_out, MAIL)


def ask(slabs: DataFrame, count: int, question: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """What each of the ``count`` slabs sends to the buckets."""
    side = _side(count)
    return _delivered(slabs.groupBy("slab").applyInArrow(lambda t: _to_groups(question(t), side), MAIL), side)


def ask_again(slabs: DataFrame, count: int, answers: DataFrame, question: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Like ``ask``, knowing what the buckets sent to each slab."""
    side = _side(count)
    groups = slabs.groupBy("slab").cogroup(answers.groupBy("target"))
    return _delivered(groups.applyInArrow(lambda t, a: _to_groups(question(t, a), side), MAIL), side)


def answer(questions: DataFrame, count: int, reply: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """What each bucket sends back to the ``count`` slabs."""
    side = _side(count)
    return _delivered(questions.groupBy("target").applyInArrow(lambda t: _to_groups(reply(t), side), MAIL), side)


def conclude(slabs: DataFrame, answers: DataFrame, result: Callable[[pa.Table, pa.Table], pa.Table], schema: StructType | str) -> DataFrame:
    """Go over the slabs a last time, with what the buckets sent them."""
    return slabs.groupBy("slab").cogroup(answers.groupBy("target")).applyInArrow(result, schema)
