"""Near-duplicate documents: an exact similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
the threshold. Such a pair must share one of the rarest shingles of either
set, which rules out most documents before any comparison. The others fall
into families that share rare shingles. A family is cut into size bands, since
linked sets have similar sizes, and each pair of neighbouring bands into tiles
of bounded size. Within a tile, bitmap signatures bound the overlap of a pair
from above, and only pairs that could still link are intersected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqspark.llm import keyexchange as kx
from aqspark.llm import textarrays as ta
from aqspark.llm.components import connected
from aqspark.sources.scratch import new_work_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Shingles of one side of a tile; a tile holds at most about twice as many.
TILE_SHINGLES = 1 << 20

# Documents of one side of a tile, at most about this many, however short they are.
TILE_DOCUMENTS = 1 << 14

SETS = "doc_id bigint, n_shingles bigint, high bigint, low bigint, rare array<bigint>, shingles array<bigint>"


def near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle: int = SHINGLE_WORDS,
    slab_bytes: int = kx.SLAB_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Each input row's ``doc_id``, ``n_shingles`` and ``component_id``.

    Texts are lower-cased (A-Z only) and split at white space. A document's set
    holds its distinct runs of ``shingle`` words; with fewer words, the whole
    sequence is the only member; without words, the set is empty and links with
    nothing. ``component_id`` is the smallest id that links lead to, the row's
    own included. Rows that share a ``doc_id`` count as one document; a NULL
    ``doc_id`` gives a NULL component. Other columns are ignored.
    """
    spark = docs.sparkSession
    slabs, count = kx.into_slabs(docs, slab_bytes)
    known = kx.answer(kx.ask(slabs, count, lambda t: _send_shingles(t, shingle, count)), count, _frequencies)
    path = new_work_dir(spark, "shingle-sets")
    kx.conclude(slabs, known, lambda t, a: _shingle_sets(t, a, shingle, min_percent, count), SETS).write.parquet(path)
    sets = spark.read.schema(SETS).parquet(path)

    # Equal sets are one member; the first document that has it stands for all.
    candidates = sets.where("rare is not null and doc_id is not null")
    name = ["high", "low", "n_shingles"]
    first = sets.where("high is not null").groupBy(name).agg(F.min("doc_id").alias("first"))
    members = candidates.join(first, name).where("doc_id = first").drop("first")
    links = _tile_links(members, _families(members), min_percent, tile_shingles)
    found = connected(links).withColumnRenamed("node", "first")
    return (
        sets.select("doc_id", *name)
        .join(first, name, "left")
        .join(found, "first", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id")).alias("component_id"))
    )


def _shingles(chunk: ta.Chunk, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every shingle of the chunk, repeats included."""
    data = ta.LOWER_ASCII[chunk.data]
    words = ta.find_words(data, chunk.starts)
    hashes = ta.span_hashes(data, words.begin, words.end)
    whole = ta.same_row(words.row, shingle)
    keys, rows = [ta.rolling(hashes, shingle)[whole]], [words.row[: len(whole)][whole]]
    counts = np.bincount(words.row, minlength=len(chunk.starts) - 1)
    begins = np.concatenate([[0], np.cumsum(counts)])
    for few in range(1, shingle):
        short = np.flatnonzero(counts == few)
        if len(short):
            keys.append(ta.rolling(hashes, few)[begins[short]])
            rows.append(short)
    return np.concatenate(keys), np.concatenate(rows)


def _send_shingles(table: pa.Table, shingle: int, buckets: int) -> pa.Table:
    keys = [np.zeros(0, np.uint64)] + [_shingles(chunk, shingle)[0] for chunk in ta.chunks(table["text"])]
    keys = np.sort(np.concatenate(keys))
    starts = ta.group_starts(keys)
    counts = np.minimum(np.diff(np.append(starts, len(keys))), 255).astype(np.uint8)
    slab = table["slab"][0].as_py()
    return kx.mail((b, slab, kx.pack(k.astype(np.uint32), c)) for b, (k, c) in kx.to_buckets(buckets, keys[starts], counts))


def _frequencies(table: pa.Table) -> pa.Table:
    """Tell each slab how often its shingles occur, unless it is once.

    Shingles travel by their low 32 bits. Any measure that all documents see
    alike serves to order shingles, so chance matches do no harm.
    """
    bucket = table["target"][0].as_py()
    parts = [(np.full(len(k), sender), k, c) for sender, (k, c) in kx.letters(table)]
    senders, keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    starts = ta.group_starts(keys[order])
    total = np.add.reduceat(counts[order].astype(np.uint32), starts)
    total = np.repeat(total, np.diff(np.append(starts, len(keys))))
    hit = order[total > 1]
    return kx.mail((s, bucket, kx.pack(*a)) for s, a in kx.to_senders(senders[hit], keys[hit], total[total > 1]))


def _shingle_sets(table: pa.Table, answers: pa.Table, shingle: int, min_percent: int, buckets: int) -> pa.Table:
    """The set size of every document, and the set itself where a similar one may exist.

    A set can overlap enough with another only if they share one of its
    ``n - ceil(n * min_percent / 100) + 1`` rarest shingles. Where all of these
    occur once, no other document can link.
    """
    known, often = kx.known_keys(answers, np.uint32)
    ids = ta.row_ids(table)
    sizes, names, rare, sets = [], [], [], []
    stored: dict[tuple, int] = {}
    for chunk in ta.chunks(table["text"]):
        keys, rows = _shingles(chunk, shingle)
        order = np.lexsort((keys, rows))
        keys, rows = keys[order], rows[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
        keys, rows = keys[new], rows[new]
        at = kx.find(known, kx.short_keys(keys, buckets))
        frequency = np.where(at >= 0, often[at] if len(often) else 1, 1)
        begins = np.searchsorted(rows, np.arange(len(chunk.starts)))
        size = np.diff(begins)
        prefix = size + (-size * min_percent) // 100 + 1
        alone = np.diff(np.concatenate([[0], np.cumsum(frequency == 1)])[begins])
        sizes.append(size)
        for row in range(len(size)):
            members = slice(begins[row], begins[row + 1])
            if not size[row] or alone[row] >= prefix[row]:
                names.append((None, None))
                rare.append(None)
                sets.append(None)
                continue
            values = keys[members].view(np.int64)
            name = (int(values.sum()), int(ta.mix(keys[members]).view(np.int64).sum()))
            names.append(name)
            # One copy of a set per slab is enough, that of the smallest id.
            place, doc_id = len(rare), ids[chunk.first + row]
            other = stored.get((*name, len(values)))
            if other is not None and ids[other] <= doc_id:
                rare.append(None)
                sets.append(None)
                continue
            if other is not None:
                rare[other] = sets[other] = None
            stored[(*name, len(values))] = place
            rarest = np.lexsort((values, frequency[members]))[: prefix[row]]
            rare.append(values[rarest[frequency[members][rarest] > 1]])
            sets.append(np.sort(values))
    high, low = zip(*names) if names else ((), ())
    arrays = [table["doc_id"], pa.array(np.concatenate(sizes) if sizes else [], pa.int64())]
    arrays += [pa.array(high, pa.int64()), pa.array(low, pa.int64())]
    arrays += [pa.array(rare, pa.list_(pa.int64())), pa.array(sets, pa.list_(pa.int64()))]
    return pa.table(arrays, names=["doc_id", "n_shingles", "high", "low", "rare", "shingles"])


def _families(members: DataFrame) -> DataFrame:
    """``doc_id`` and ``family``: documents that lead to one another by shared rare shingles."""
    tokens = members.select("doc_id", F.explode("rare").alias("token"))
    first = tokens.groupBy("token").agg(F.min("doc_id").alias("first"))
    shared = tokens.join(first, "token").where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return connected(shared.distinct()).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def _tile_links(members: DataFrame, families: DataFrame, min_percent: int, tile_shingles: int) -> DataFrame:
    """Links ``(a, b)`` that connect every similar pair of each family, found tile by tile."""
    # Sizes of linked sets differ by at most one band.
    width = math.log(100 / min_percent) * (1 + 1e-9)
    band = F.floor(F.log("n_shingles") / F.lit(width)).cast("int")
    sized = members.join(families, "doc_id").select("family", band.alias("band"), "doc_id", "n_shingles", "shingles")
    room = F.greatest("n_shingles", F.lit(tile_shingles // TILE_DOCUMENTS))
    blocks = F.ceil(F.sum(room) / F.lit(tile_shingles)).cast("int")
    cells = sized.groupBy("family", "band").agg(blocks.alias("blocks"))
    near = cells.select("family", F.col("band").alias("near_band"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("near_block"))
    placed = sized.join(cells, ["family", "band"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    own, other = F.struct(F.col("band").alias("x"), F.col("block").alias("y")), F.struct(F.col("near_band").alias("x"), F.col("near_block").alias("y"))
    tiles = placed.join(near, "family").where("abs(band - near_band) <= 1").select(
        "family",
        F.least(own, other).alias("low_cell"),
        F.greatest(own, other).alias("high_cell"),
        F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"),
        "doc_id",
        "shingles",
    )
    return tiles.groupBy("family", "low_cell", "high_cell").applyInArrow(lambda t: link_tile(t, min_percent), "a bigint, b bigint")


def link_tile(table: pa.Table, min_percent: int) -> pa.Table:
    """Links between a tile's documents; pairs already connected within the tile are not compared again.

    ``side`` is 0 in a tile of one cell; else only documents of different sides are compared.
    The links do not depend on the order of rows, so a repeated task gives the same ones.
    """
    column = table["shingles"].combine_chunks()
    starts = column.offsets.to_numpy()
    values = column.values.to_numpy()
    sizes = np.diff(starts)
    order = np.lexsort((table["doc_id"].to_numpy(), sizes))
    ids, sides = table["doc_id"].to_numpy()[order], table["side"].to_numpy()[order]
    sets = [values[starts[i] : starts[i + 1]] for i in order]
    sizes = sizes[order]
    # Bits enough that the largest set fills less than half of them.
    words = 1 << max(0, int(sizes[-1] // 32).bit_length())
    bits = np.zeros((len(sets), words * 64), bool)
    for row, members in enumerate(sets):
        bits[row, members & (words * 64 - 1)] = True
    signatures = np.packbits(bits, axis=1).view(np.uint64)
    label = np.arange(len(sets))
    links = []
    for i in range(1, len(sets)):
        smallest = int(np.searchsorted(sizes[:i], -(-sizes[i] * min_percent // 100)))
        rivals = smallest + np.flatnonzero((label[smallest:i] != label[i]) & ((sides[smallest:i] != sides[i]) | (sides[i] == 0)))
        if len(rivals):
            # A bit that only one side has set stands for at least one shingle that the other lacks.
            missing = np.bitwise_count(signatures[i] & ~signatures[rivals]).sum(1, dtype=np.int64)
            lacking = np.bitwise_count(signatures[rivals] & ~signatures[i]).sum(1, dtype=np.int64)
            most = np.minimum(sizes[i] - missing, sizes[rivals] - lacking)
            rivals = rivals[100 * most >= min_percent * (sizes[i] + sizes[rivals] - most)]
        batch = 8
        while len(rivals):
            now, rivals = rivals[:batch], rivals[batch:]
            counts = sizes[now]
            shared = _intersections(sets[i], np.concatenate([sets[j] for j in now]), np.cumsum(counts) - counts)
            for j in now[100 * shared >= min_percent * (sizes[i] + counts - shared)]:
                if label[j] != label[i]:
                    links.append((ids[i], ids[j]))
                    label[label == label[j]] = label[i]
            rivals = rivals[label[rivals] != label[i]]
            batch *= 4
    a, b = zip(*links) if links else ((), ())
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _intersections(one: np.ndarray, others: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many members of the ordered array ``one`` each of the concatenated sets holds."""
    at = np.minimum(np.searchsorted(one, others), len(one) - 1)
    return np.add.reduceat((one[at] == others).astype(np.int64), starts)
