"""Benchmark decontamination: documents that hold a benchmark item, nearly or exactly.

An item leaks where a window of the document, as long as the item, is similar
to it by weighted word shingles. Any such window shares one of a few chosen
shingles of the item. A small bitmap of these, looked up within each row, sorts
out nearly all documents without a leak. In the others, windows are looked at
that hold enough of the item's shingles to be similar, in whatever order. Their
SimHash fingerprints must lie within a radius of the item's; the similarity of
those is then computed exactly. Every step is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqspark.sources.scratch import new_work_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 80

FINGERPRINT_BITS = 64

# Windows at the lowest similarity differ in about 10 of 64 bits, give or take 3.
RADIUS = 24

# The bitmap has 64 to 128 bits for each chosen shingle, up to this many 64-bit words.
# With more shingles than that, more documents pass it; none is lost.
BITMAP_WORDS = 1 << 17
BITMAP_PROBES = 3


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of every run of ``size`` words in lower case, repeats included; NULL if there are fewer words."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    return F.transform(F.array(words), lambda w: F.when(F.size(w) >= size, _runs(w, size)))[0]


def _runs(words: Column, size: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))


def fingerprint(hashes: Column) -> Column:
    """SimHash: each bit is the majority of that bit over all shingles, so repeats weigh more."""
    bits = F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1))

    def majority(bit: Column) -> Column:
        one = lambda h: F.call_function("shiftrightunsigned", h, bit).bitwiseAND(F.lit(1).cast("long"))
        votes = F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + one(h))
        return F.when(2 * votes > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(bits, majority), F.lit(0).cast("long"), lambda total, b: total.bitwiseOR(b))


def common_weight(one: Column, other: Column) -> Column:
    """How many shingles two lists have in common, repeats counted as often as both have them."""
    count = lambda of, value: F.size(F.filter(of, lambda h: h == value))
    return F.aggregate(F.array_distinct(one), F.lit(0), lambda total, h: total + F.least(count(one, h), count(other, h)))


def _bit_places(hash_: Column, words: int) -> list[Column]:
    return [F.shiftrightunsigned(hash_, 19 * probe).bitwiseAND(F.lit(64 * words - 1)) for probe in range(BITMAP_PROBES)]


def bitmap_test(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test that every hash in the one column of ``hashes`` passes, and few others."""
    words = 64
    count = hashes.count()
    while words < min(count, BITMAP_WORDS):
        words *= 2
    (hash_,) = hashes.columns
    place = hashes.select(F.explode(F.array(*_bit_places(F.col(hash_), words))).alias("place"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(F.lit(63)).cast("int"))
    filled = place.groupBy(F.shiftrightunsigned("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    content = ["0"] * words
    for row in filled:
        content[row.word] = str(row.bits)
    # Folded into one constant, so that a look-up is one array access.
    bitmap = F.split(F.lit(",".join(content)), ",").cast("array<bigint>")

    def test(value: Column) -> Column:
        found = F.lit(True)
        for at in _bit_places(value, words):
            word = F.get(bitmap, F.shiftrightunsigned(at, 6).cast("int"))
            found &= F.call_function("shiftrightunsigned", word, at.bitwiseAND(F.lit(63)).cast("int")).bitwiseAND(F.lit(1).cast("long")) == 1
        return found

    return test


def find_leaks(docs: DataFrame, items: DataFrame, min_percent: int = MIN_PERCENT, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per leak: ``doc_id``, ``item_id``, ``start_word``, ``n_words`` and ``similarity`` of the best window.

    Similarity is the weighted Jaccard measure of word shingles in lower case.
    A window is as long as the item, or the whole document if that is shorter;
    its parts may stand in another order than the item's. Texts with fewer
    than ``size`` words hold no shingle and never match; neither do NULL texts.
    Rows with equal ids are read as one more version of the same document or
    item. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "leak-search")
    known = items.select("item_id", shingles(F.col("text"), size).alias("item")).where("item is not null").distinct()
    known.select(F.monotonically_increasing_id().alias("item_no"), "*", fingerprint(F.col("item")).alias("item_print")).write.parquet(f"{path}/items")
    known = spark.read.parquet(f"{path}/items")
    # A similar window lacks at most a fifth of the item's shingles, so one of these is always there.
    needed = F.size("item") - F.ceil(F.size("item") * F.lit(min_percent) / 100).cast("int") + 1
    chosen = known.select(F.explode(F.slice(F.array_sort(F.array_distinct("item")), F.lit(1), needed)).alias("shingle")).distinct()
    is_chosen = bitmap_test(chosen)
    texts = docs.select("doc_id", shingles(F.col("text"), size).alias("all")).where(F.exists("all", is_chosen))
    texts.select(F.monotonically_increasing_id().alias("row_no"), "*").write.parquet(f"{path}/texts")

    # Written tables have a known size, by which Spark decides whether to broadcast them.
    texts = spark.read.parquet(f"{path}/texts")
    index = known.select("item_no", F.size("item").alias("length"), F.explode(F.array_distinct("item")).alias("shingle"))
    rows = texts.select("row_no", F.size("all").alias("total"), F.posexplode("all").alias("at", "shingle"))
    hits = rows.join(index, "shingle").groupBy("row_no", "item_no", "total", "length").agg(F.sort_array(F.collect_list("at")).alias("hits"))
    # A similar window still is one when moved on to its first hit, if it does not run over the end.
    width = F.least("length", "total")
    enough = F.ceil((F.col("length") + width) * F.lit(min_percent) / (100 + min_percent)).cast("int")
    dense = F.filter("hits", lambda at, i: F.get("hits", i + enough - 1) < at + width)
    start = F.explode(F.array_distinct(F.transform(dense, lambda at: F.least(at, F.col("total") - width))))
    hits.select("row_no", "item_no", width.alias("width"), start.alias("start")).write.parquet(f"{path}/starts")

    windows = spark.read.parquet(f"{path}/starts").join(texts, "row_no").join(known, "item_no")
    windows = windows.select("doc_id", "item_id", "start", "width", "item", "item_print", F.slice("all", F.col("start") + 1, F.col("width")).alias("window"))
    near = windows.where(F.bit_count(fingerprint(F.col("window")).bitwiseXOR(F.col("item_print"))) <= radius)
    both = F.size("item") + F.size("window")
    similarity = F.transform(F.array(common_weight(F.col("item"), F.col("window"))), lambda common: common / (both - common))[0]
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), (F.col("width") + size - 1).alias("n_words")))
    return (
        near.withColumn("similarity", similarity)
        .where(F.col("similarity") >= min_percent / 100)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).cast("long").alias("start_word"), F.col("best.n_words").cast("long").alias("n_words"), "best.similarity")
    )
