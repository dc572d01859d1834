"""Chat training texts from trees of replies.

Messages name the message they reply to. Self-joins that double their reach
each round connect every last reply with all messages before it. The branches
of a tree are ranked by score, and each chosen one becomes a single text with
marked turns. Marks inside messages are escaped, so that the text can be read
back exactly. Every step is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aqspark.sources.scratch import shared_root

START, END = "<|im_start|>", "<|im_end|>\n"

# Stands for a line break in a role, which ends at the first one.
ROLE_BREAK = "<|nl|>"


def escape(text: Column) -> Column:
    r"""Put a backslash into every ``<|``, and one more into ``<\|`` and so on, so that no mark is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def replies_in_order(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations, ``(conv_id, turn, role, text)``, as trees of one branch.

    Each turn replies to the one before. Equal turns are ordered by role and
    text; missing turns come last. Repeated rows are messages of their own.
    """
    order = W.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    number = F.row_number().over(order)
    numbered = turns.select(F.col("conv_id").alias("tree_id"), number.cast("long").alias("message_id"), "role", "text")
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return numbered.select("tree_id", "message_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def branches(messages: DataFrame) -> DataFrame:
    """``tree_id``, ``leaf_id``, ``message_id`` and ``distance`` of every message on the way from a last reply to its root.

    A message whose parent is missing is a root. Messages that reply to one
    another in a circle, and those below them, have no root and are left out.
    """
    shared_root(messages.sparkSession)
    nodes = messages.select("tree_id", "message_id", "parent_id").checkpoint()
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    same_tree = F.col("a.tree_id").eqNullSafe(F.col("b.tree_id"))
    reach = nodes.alias("a").join(known.alias("b"), same_tree & (F.col("a.parent_id") == F.col("b.parent_id")), "left_semi")
    reaches = [reach.select("tree_id", "message_id", F.col("parent_id").alias("before")).checkpoint()]
    total = nodes.count()
    while not reaches[-1].isEmpty() and 1 << (len(reaches) - 1) <= total:
        a, b = reaches[-1].alias("a"), reaches[-1].alias("b")
        further = a.join(b, same_tree & (F.col("a.before") == F.col("b.message_id")))
        reaches.append(further.select("a.tree_id", "a.message_id", "b.before").checkpoint())
    endless = reaches.pop()
    has_reply = F.col("a.message_id") == F.col("b.before")
    paths = nodes.select("tree_id", "message_id")
    if len(reaches):
        paths = paths.alias("a").join(reaches[0].alias("b"), same_tree & has_reply, "left_anti")
    paths = paths.alias("a").join(endless.alias("b"), same_tree & (F.col("a.message_id") == F.col("b.message_id")), "left_anti")
    paths = paths.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("distance"))
    for power in reversed(range(len(reaches))):
        jump = paths.alias("a").join(reaches[power].alias("b"), same_tree & (F.col("a.message_id") == F.col("b.message_id")))
        # Stored each round: the plan would double otherwise.
        paths = paths.union(jump.select("a.tree_id", "leaf_id", F.col("b.before"), F.col("distance") + (1 << power))).checkpoint()
    return paths


def conversations(messages: DataFrame, keep: int = 1, learn_role: str = "assistant") -> DataFrame:
    """The ``keep`` best branches of each tree as training texts.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree),
    ``parent_id``, ``role``, ``text`` and ``score``; other columns are ignored. A branch's
    score is the mean over its messages (missing ones count 0); ties go to the
    smaller ``leaf_id``. Returns ``tree_id``, ``leaf_id``, ``rank``, ``score``,
    ``formatted`` and ``learn``: the spans of ``formatted``, in code points,
    that hold the texts of ``learn_role``. NULL roles and texts are empty.
    """
    same_tree = F.col("a.tree_id").eqNullSafe(F.col("b.tree_id"))
    rows = branches(messages).alias("a").join(messages.alias("b"), same_tree & (F.col("a.message_id") == F.col("b.message_id")))
    role, text = F.coalesce("b.role", F.lit("")), F.coalesce("b.text", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))
    rows = rows.select(
        "a.tree_id", "leaf_id", "distance", F.coalesce("b.score", F.lit(0.0)).alias("score"),
        head.alias("head"), escape(text).alias("body"), (role == learn_role).alias("learned"),
    )
    branch = ["tree_id", "leaf_id"]
    rows = rows.withColumn("turn", F.concat("head", "body", F.lit(END)))
    before = F.sum(F.length("turn")).over(W.partitionBy(*branch).orderBy(F.desc("distance"))) - F.length("turn")
    begin = before + F.length("head")
    span = F.when(F.col("learned"), F.struct(begin.alias("begin"), (begin + F.length("body")).alias("end")))
    turns = rows.select(*branch, "score", "turn", (-F.col("distance")).alias("place"), span.alias("span"))
    whole = turns.groupBy(branch).agg(F.avg("score").alias("score"), F.array_sort(F.collect_list(F.struct("place", "turn", "span"))).alias("turns"))
    ranked = whole.withColumn("rank", F.row_number().over(W.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")))
    return ranked.where(F.col("rank") <= keep).select(
        *branch, "rank", "score",
        F.array_join("turns.turn", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("learn"),
    )


def read_turns(formatted: Column) -> Column:
    """The roles and texts that a training text was made from."""
    parts = F.split(formatted, END.replace("|", r"\|"))
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        role = F.replace(F.substring(part, F.lit(len(START) + 1), line - len(START) - 1), F.lit(ROLE_BREAK), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substring(part, line + 1, F.length(part))).alias("text"))

    return F.transform(parts, turn)


def read_learned(formatted: Column, learn: Column) -> Column:
    """The texts under the given spans."""
    return F.transform(learn, lambda s: unescape(F.substring(formatted, s["begin"].cast("int") + 1, (s["end"] - s["begin"]).cast("int"))))
