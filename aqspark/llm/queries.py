"""Named results over a data folder: each applies one operator to its whole table.

The operators return texts, spans and links; these reports reduce them to
counts and digests that are small and easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqspark.llm import (
    block_repeats,
    chat_trees,
    decontamination,
    html_content,
    jaccard_join,
    license_index,
    packing,
    periodic_runs,
    quality_rules,
    suffix_dedup,
    token_counts,
    url_rules,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def suffix_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once byte strings seen in earlier documents are cut out."""
    out = suffix_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    spans = F.size("removed").cast("long").alias("n_spans")
    return out.select("doc_id", "n_bytes", "n_removed", spans, F.sha2("kept", 256).alias("kept_sha256"))


def block_repeats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of words seen in earlier documents are cut out."""
    out = block_repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = _table(spark, data_dir, "pages")
    return html_content.extract(pages, html_content.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


# The rules of the URL report: verdict, then host and start of the path.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by the longest rule that fits their URL."""
    rules = url_rules.publish_rules(spark, URL_RULES)
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics and whether the base check and the learned rules keep it."""
    docs = _table(spark, data_dir, "documents")
    judged = quality_rules.judge(docs.select("doc_id", "text"), quality_rules.learn_rules(docs, _table(spark, data_dir, "labels")), "quality_check")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *(f"quality_check.{n}" for n in names))


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, named by its smallest id."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its tokens."""
    pieces = packing.pack(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"))


def periodic_runs_digests(docs: DataFrame) -> DataFrame:
    """How many runs of repeating words each document has, the one that repeats most often, and digests of all runs and of what is left."""
    out = periodic_runs.collapse_runs(docs)
    # Fractions are compared by multiplying across, so that ties are exact; of equal ones the first stays.
    more = lambda best, run: best["period"].isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    most = F.aggregate("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return out.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"most.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"),
    )


def licenses_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names, where, and how well the best match fits."""
    scanned = license_index.scan(_table(spark, data_dir, "documents").select("doc_id", "text"), name="found")
    joined = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    named = F.filter("found.matches", lambda m: m["template"] < len(license_index.PHRASES))
    return scanned.select("doc_id", "found", named.alias("named")).select(
        "doc_id",
        "found.n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").cast("long").alias("first_word"),
        F.array_max("named.start").cast("long").alias("last_word"),
        joined(F.col("named")).alias("base_labels"),
        joined(F.col("found.matches")).alias("labels"),
        F.coalesce(F.array_max("found.matches.score"), F.lit(0.0)).alias("score"),
    )


def leaks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the best matching window."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and learned texts, read back from its training text."""
    chats = chat_trees.conversations(chat_trees.replies_in_order(turns))
    read = chats.select(
        F.col("tree_id").alias("conv_id"),
        "formatted",
        chat_trees.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat_trees.read_learned(F.col("formatted"), F.col("learn")), "").alias("learned"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(lines).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
