"""Connected components of a link table, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqspark.sources.scratch import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) of all nodes in ``links(a, b)``.

    Each round gives every node the smallest label around it and then that
    label's own label, so paths shrink by more than half. Labels are
    written to the shared folder every round. A node with very many links
    is only a long key of a join, which adaptive execution splits. Joins merge
    sorted rows: a broadcast each round would pile up tables in the driver.

    Both directions of a link come from one reading of ``links``: a second one
    may give other links where these depend on the order of rows.
    """
    there = F.struct(F.col("a").alias("node"), F.col("b").alias("other"))
    back = F.struct(F.col("b").alias("node"), F.col("a").alias("other"))
    both = stored(links.select(F.inline(F.array(there, back))).where("node <> other").distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        around = both.join(labels.withColumnRenamed("node", "other").hint("merge"), "other").groupBy("node").agg(F.min("component").alias("least"))
        hooked = labels.join(around.hint("merge"), "node").select("node", F.least("component", "least").alias("component"), F.col("component").alias("old"))
        further = hooked.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = F.coalesce("further", "component")
        moved = (jumped != F.col("old")).alias("moved")
        rounds = stored(hooked.join(further.hint("merge"), "component").select("node", jumped.alias("component"), moved), "labels")
        labels = rounds.select("node", "component")
        if rounds.where("moved").isEmpty():
            return labels
