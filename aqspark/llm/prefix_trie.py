"""The tree of all openings that conversations share, built by burst tries.

Turns become short fixed-size records, and a conversation is the string of its
records. All conversations start in one container under the root. A container
with too many turns bursts: a node takes its place, and its conversations are
dealt to new containers by their next turn. The containers that remain are
dealt to shards, where each is sorted and swept once into its nodes. What the
containers found is then added up along the few nodes above them.

Such a tree shows what can be computed once and used again when many
conversations are read by a model: each node is an opening, with how many
conversations start with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqspark.sources.scratch import new_work_dir, shared_root

# Turns that a container may hold before it bursts, and that a shard holds on average.
CONTAINER_TURNS = 1 << 14
SHARD_TURNS = 1 << 16

# A turn's record: half of the SHA-256 of its role and text, and the text's length.
HASH_BYTES, LENGTH_BYTES = 16, 4
RECORD = HASH_BYTES + LENGTH_BYTES

# The ids of one block (that differ in these low bits) are joined before they are hashed, so that a very common conversation is a few rows.
BLOCK_BITS = 12

NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
NO_ENDS = hashlib.sha256().hexdigest()

ENDINGS = pa.schema([("path", pa.binary()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
COUNTS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
SWEPT = pa.schema([*((name, pa.int64()) for name in COUNTS), ("ends_sha256", pa.string()), ("top", pa.binary())])


def opening(path: Column, turns: Column) -> Column:
    return F.substring(path, F.lit(1), (turns * RECORD).cast("int"))


def turns_in(path: Column) -> Column:
    return (F.octet_length(path) / RECORD).cast("int")


def paths_of(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id`` and ``path``, the records of its turns, of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    record = F.concat(F.substring(content, 1, 2 * HASH_BYTES), F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", record.alias("record")).alias("step"))
    if conversations is not None:
        missing = F.lit(None).cast(rows.schema["step"].dataType)
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), missing.alias("step")))
    steps = F.sort_array(F.collect_list("step"))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(steps["record"], "")).alias("path"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each different path once, with how many conversations have it, the smallest, and the SHA-256 of all their ids in order."""
    block = F.shiftright("conv_id", BLOCK_BITS).alias("block")
    blocks = paths.groupBy("path", block).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    blocks = blocks.select("path", "block", F.array_min("ids").alias("conv_id"), F.size("ids").alias("count"), F.array_join("ids", ",").alias("ids"))
    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(_join_blocks, "path binary, n_convs bigint, conv_id bigint, ends_sha256 string")


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring rows with one path, holding one block of ids at a time."""
    path, count, first, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for row in zip(*(batch[name].to_pylist() for name in ("path", "conv_id", "count", "ids"))):
            if row[0] == path:
                count += row[2]
                digest.update(b"," + row[3].encode())
                continue
            if path is not None:
                done.append((path, count, first, digest.hexdigest()))
            path, first, count = row[:3]
            digest = hashlib.sha256(row[3].encode())
        yield _batch(done, ENDINGS)
    if path is not None:
        yield _batch([(path, count, first, digest.hexdigest())], ENDINGS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def burst(paths: DataFrame, container_turns: int) -> DataFrame:
    """Deal paths to containers: adds ``head``, the number of turns that lead to its container.

    ``head`` is NULL for a path that ends where a container burst. Each round
    bursts all containers that are too large, past the turns that everything
    in one has in common.
    """
    size = turns_in(F.col("path")) + 1
    open_, head = paths.withColumn("head", F.lit(0)), opening(F.col("path"), F.col("head"))
    placed = None
    while True:
        content = open_.groupBy(head.alias("top")).agg(F.sum(size).alias("turns"), F.min("path").alias("low"), F.max("path").alias("high"))
        shorter = F.least(turns_in(F.col("low")), turns_in(F.col("high")))
        same = F.filter(F.sequence(F.lit(0), shorter), lambda i: opening(F.col("low"), i) == opening(F.col("high"), i))
        large = content.where(F.col("turns") > container_turns).where("low <> high").select("top", F.array_max(same).alias("common")).checkpoint()
        if large.isEmpty():
            return open_ if placed is None else placed.unionByName(open_)
        dealt = open_.withColumn("top", head).join(large, "top", "left").checkpoint()
        rest = dealt.where("common is null").select(open_.columns)
        burst_ = dealt.where("common is not null").withColumn("head", F.when(turns_in(F.col("path")) > F.col("common"), F.col("common") + 1)).select(open_.columns)
        rest = rest.unionByName(burst_.where("head is null"))
        placed = rest if placed is None else placed.unionByName(rest)
        open_ = burst_.where("head is not null")


def sweep(table: pa.Table) -> pa.Table:
    """All nodes of a shard's containers: the sorted paths are read once, with the nodes of the last one kept open.

    ``top`` is the path of a container's first node, and NULL for all others.
    Parents of first nodes are left NULL.
    """
    rows = sorted(zip(*(table[name].to_pylist() for name in ("path", "head", "n_convs", "conv_id", "ends_sha256"))))
    nodes: list[list] = []
    parents: list[int | None] = []
    branch: list[int] = []  # the open nodes, from a container's first one down

    def close(keep: int) -> None:
        while len(branch) > keep:
            node = nodes[branch.pop()]
            node[5] = node[5] or 1
            node[6] += (node[3] - 1) * node.pop()
            if branch:
                above = nodes[branch[-1]]
                above[0] = min(above[0], node[0])
                above[3] += node[3]
                above[4] += 1
                above[5] += node[5]
                above[6] += node[6]

    last, top = b"", 0
    for path, head, count, conv_id, digest in rows:
        at = 0
        while at < len(last) and last[at : at + RECORD] == path[at : at + RECORD]:
            at += RECORD
        shared = at // RECORD
        close(max(0, shared - top + 1) if branch and head == top and shared >= head else 0)
        for depth in range(head + len(branch), len(path) // RECORD + 1):
            end = depth * RECORD
            parents.append(branch[-1] if branch else None)
            length = int.from_bytes(path[end - LENGTH_BYTES : end], "big") if depth else 0
            branch.append(len(nodes))
            nodes.append([conv_id, depth, None, 0, 0, 0, 0, NO_ENDS, None if parents[-1] is not None else path[:end], length])
        node = nodes[branch[-1]]
        node[0], node[3], node[7] = min(node[0], conv_id), node[3] + count, digest
        last, top = path, head
    close(0)
    for node, parent in zip(nodes, parents):
        node[2] = None if parent is None else nodes[parent][0]
    return pa.Table.from_batches([_batch(nodes, SWEPT)])


def build(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node: every different opening of ``d`` turns is a node of depth ``d``, from the root on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by ``turn``, NULL first; equal ones follow in
    a fixed order. A NULL role or text is empty, and rows without a
    ``conv_id`` are left out. ``conversations`` may list ``conv_id`` values that
    also count if they have no turn. Without any conversation there is no node.

    A node's members are the conversations that start with it. Returns
    ``conv_id`` (the smallest member) and ``depth``, which together name the
    node, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children from here on), ``saved_tokens`` (from
    here on, the length of each node's last text times its members but one) and
    ``ends_sha256`` (of the ids, in order and joined by commas, of members that
    have no further turn).

    The records of one conversation, 20 bytes a turn, must fit in a task; its
    texts need not.
    """
    spark = turns.sparkSession
    shared_root(spark)
    folder = new_work_dir(spark, "prefix-trie")
    distinct_paths(paths_of(turns, conversations)).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    dealt = burst(paths, container_turns)
    total = paths.agg(F.sum(turns_in(F.col("path")) + 1)).first()[0] or 0
    shard = F.pmod(F.xxhash64(opening(F.col("path"), F.col("head"))), F.lit(-(-total // shard_turns) or 1))
    schema = NODE + ", top binary"
    dealt.where("head is not null").groupBy(shard.alias("shard")).applyInArrow(sweep, schema).write.parquet(f"{folder}/swept")
    swept = spark.read.parquet(f"{folder}/swept")

    # The nodes above the containers, from the containers' first nodes and the conversations that end in between.
    tops = swept.where("top is not null").withColumn("reach", F.col("depth") - 1)
    ends = dealt.where("head is null").select(
        "conv_id", turns_in(F.col("path")).cast("long").alias("reach"), "n_convs", "ends_sha256", F.col("path").alias("top"),
        *(F.lit(0).cast("long").alias(name) for name in ("n_leaves", "saved_tokens")), F.lit(None).cast("long").alias("depth"),
    )
    below = tops.select(ends.columns).unionByName(ends).where("reach >= 0").select("*", F.explode(F.sequence(F.lit(0).cast("long"), "reach")).alias("level"))
    above = below.groupBy("level", opening(F.col("top"), F.col("level")).alias("path")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
        F.count_if(F.col("depth") == F.col("level") + 1).alias("n_children"),
        F.max(F.when(F.col("depth").isNull() & (F.col("reach") == F.col("level")), F.col("ends_sha256"))).alias("ends_sha256"),
    )
    length = F.conv(F.hex(F.substring("path", -LENGTH_BYTES, LENGTH_BYTES)), 16, 10).cast("long")
    above = above.withColumn("own", F.when(F.col("level") > 0, (F.col("n_convs") - 1) * length).otherwise(0)).checkpoint()
    lines = above.select(F.col("level").alias("from"), F.col("path").alias("top"), "own", F.explode(F.sequence(F.lit(0).cast("long"), "level")).alias("level"))
    added = lines.groupBy("level", opening(F.col("top"), F.col("level")).alias("path")).agg(
        F.sum("own").alias("saved_above"), F.count_if(F.col("from") == F.col("level") + 1).alias("more_children")
    )
    names = above.select((F.col("level") + 1).alias("depth"), F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    above = above.join(added, ["level", "path"]).select(
        "conv_id", F.col("level").alias("depth"), "n_convs", (F.col("n_children") + F.col("more_children")).alias("n_children"), "n_leaves",
        (F.col("saved_tokens") + F.col("saved_above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"), F.col("path").alias("top"),
    )
    first = above.unionByName(swept.where("top is not null").select(above.columns))
    first = first.withColumn("parent", F.when(F.col("depth") > 0, opening(F.col("top"), F.col("depth") - 1))).join(names, ["depth", "parent"], "left")
    columns = [*COUNTS, "ends_sha256"]
    return first.select(columns).unionByName(swept.where("top is null").select(columns))
