"""From raw documents to packed training sequences, in stages that are written and read again one by one.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on, with the columns of the documents table; the last returns packed pieces.
``run`` applies all stages, with every result written to the shared working
folder, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqspark.llm import decontamination, jaccard_join, packing, quality_rules, suffix_dedup
from aqspark.sources.scratch import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _new_column(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` is called that."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules learned from the labelled ones."""
    rules = quality_rules.learn_rules(docs, _table(spark, data_dir, "labels"))
    check = _new_column(docs, "quality_check")
    return quality_rules.judge(docs, rules, check).where(f"{check}.kept").drop(check)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates.

    Rows that share a ``doc_id`` are one document, of which the row with the
    longest text stays. Rows without a ``doc_id`` belong to no group and all stay.
    """
    groups = jaccard_join.near_duplicates(docs)
    first = docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)
    longest = F.max(F.struct(F.length("text").alias("size"), F.struct(*docs.columns).alias("row"))).alias("longest")
    return first.groupBy("doc_id").agg(longest).select("longest.row.*").unionByName(docs.where("doc_id is null"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out byte strings that earlier documents hold; documents without any text left go.

    Every row keeps its own columns, also where several share a ``doc_id`` or have none.
    """
    rows = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    cut = suffix_dedup.remove_repeats(rows, whole_characters=True, carried="row").select("row.*", F.col("kept").cast("string").alias("text"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.where(F.trim("text") != "").withColumn("n_chars", n_chars).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; those without a ``doc_id`` are told apart by their text."""
    key = _new_column(docs, "leak_name")
    name = F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256))
    leaks = decontamination.find_leaks(docs.select(name.alias("doc_id"), "text"), _table(spark, data_dir, "benchmark"))
    return docs.withColumn(key, name).join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in token sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("repeated text", cut_repeated_text),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of a data folder."""
    docs = _table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
