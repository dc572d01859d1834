"""Quality filtering by a decision list learned from labelled documents.

Plain statistics describe each text. Sequential covering learns rules from the
labelled documents: grow a conjunction of thresholds that covers many bad texts
and few good ones, prune it on documents held back from growing, set aside what
it covers, and go on until no new rule is precise enough. The rules become one
ordered Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqspark.llm import textarrays as ta

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

# What rules may test, from the statistics.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Labelled documents the rules are learned from, at most; they go to the driver as a few numbers each.
MAX_LABELLED = 20_000

# A rule must be right about this share of the texts it rejects.
MIN_PRECISION = 0.95

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def with_statistics(docs: DataFrame, name: str) -> DataFrame:
    """Add a struct column ``name`` with the statistics of ``text`` (all 0 for NULL).

    Words are runs without white space. ``word_chars`` counts their code
    points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines
    with a word that equal an earlier line, and ``n_repeat_words`` the words
    inside any run of three words that the text holds more than once.
    """
    added = T.StructField(name, T.StructType([T.StructField(s, T.LongType()) for s in STATISTICS]))
    schema = T.StructType([*(f for f in docs.schema.fields if f.name != name), added])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [chunk_statistics(chunk) for chunk in ta.chunks(batch["text"])]
            values = [pa.array(np.concatenate([p[i] for p in parts]) if parts else [], pa.int64()) for i in range(len(STATISTICS))]
            names = [n for n in batch.schema.names if n != name]
            columns = [batch[n] for n in names] + [pa.StructArray.from_arrays(values, list(STATISTICS))]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, name])

    return docs.mapInArrow(add, schema)


def chunk_statistics(chunk: ta.Chunk) -> list[np.ndarray]:
    """One array per statistic, with a number for each row of the chunk."""
    data, starts = chunk.data, chunk.starts
    rows = len(starts) - 1
    words = ta.find_words(data, starts)
    n_words = np.bincount(words.row, minlength=rows)
    if not len(words.row):
        return [n_words] + [np.zeros(rows, np.int64)] * (len(STATISTICS) - 1)

    def per_row(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[starts])

    # Characters start at every byte that is not a continuation byte.
    word_chars = per_row(~ta.IS_SPACE[data] & ((data & 0xC0) != 0x80))

    line = np.unique(np.concatenate([starts[:-1], np.flatnonzero(data == 10) + 1]))
    line = line[line < len(data)]
    line_end = np.append(line[1:], len(data))
    line_end = line_end - (data[line_end - 1] == 10)
    used = np.diff(np.searchsorted(words.begin, np.append(line, len(data)))) > 0
    line, line_end = line[used], line_end[used]
    line_row = np.searchsorted(starts, line, "right") - 1
    later = _repeats(ta.span_hashes(data, line, line_end), line_row, first_too=False)

    repeated = np.zeros(len(words.row) + 1, np.int64)
    inside = np.flatnonzero(ta.same_row(words.row, 3))
    triples = ta.rolling(ta.span_hashes(data, words.begin, words.end), 3)[inside]
    twice = inside[_repeats(triples, words.row[inside], first_too=True)]
    repeated[twice] += 1
    repeated[twice + 3] -= 1
    covered = np.cumsum(repeated[:-1]) > 0

    count = lambda row, flags: np.bincount(row[flags], minlength=rows)
    capitals = per_row((data >= 65) & (data <= 90))
    return [n_words, word_chars, per_row(IS_SYMBOL[data]), count(line_row, later), count(words.row, covered), np.bincount(line_row, minlength=rows), capitals]


def _repeats(hashes: np.ndarray, rows: np.ndarray, first_too: bool) -> np.ndarray:
    """Which values occur more than once in their row; without ``first_too``, only from the second time on."""
    keys = ta.mix(hashes + rows.astype(np.uint64) * np.uint64(ta.BASE))
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][equal]] = True
    if first_too:
        out[order[:-1][equal]] = True
    return out


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, min_precision: float = MIN_PRECISION
) -> list[Rule]:
    """Rules for texts to reject, from ``labels`` with ``quality`` 0 (bad) or 1 (good).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their id. Without labels there are no rules.
    """
    chosen = labels.where("doc_id is not null and quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    chosen = chosen.select(F.col("doc_id").alias("labelled_id"), "quality")
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "quality")
    table = with_statistics(known, "statistics").select("quality", "statistics.*").toPandas()
    features = {name: (table[a] / table[b].clip(lower=1)).to_numpy(float) for name, (a, b) in FEATURES.items()}
    return cover(features, table["quality"].to_numpy() == 0, min_precision)


def cover(features: dict[str, np.ndarray], bad: np.ndarray, min_precision: float, seed: int = 0) -> list[Rule]:
    """Learn rules one after another, each on what the earlier ones leave."""
    left = np.ones(len(bad), bool)
    held_back = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    rules: list[Rule] = []
    while (left & bad & ~held_back).sum() >= 5:
        rule = _grow(features, bad, left & ~held_back)
        rule = _prune(features, bad, left & held_back, rule)
        hit = left & matches(features, rule)
        if not rule or hit.sum() < 5 or (hit & bad).sum() < min_precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def matches(features: dict[str, np.ndarray], rule: Rule) -> np.ndarray:
    out = np.ones(len(next(iter(features.values()))), bool)
    for c in rule:
        out &= features[c.feature] > c.threshold if c.above else features[c.feature] <= c.threshold
    return out


def _grow(features: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Add the threshold that gains most information about bad texts until only these are covered."""
    rule: Rule = ()
    while (rows & ~bad).any() and len(rule) < 4:
        base = np.log2((rows & bad).sum() / rows.sum())
        best = (0.0, None, rows)
        for name, values in features.items():
            for threshold in np.unique(np.quantile(values[rows], np.linspace(0, 1, 65))):
                for above in (True, False):
                    now = rows & (values > threshold if above else values <= threshold)
                    hits = (now & bad).sum()
                    gain = hits * (np.log2(hits / now.sum()) - base) if hits else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(name, above, float(threshold)), now)
        if best[1] is None:
            break
        rule, rows = (*rule, best[1]), best[2]
    return rule


def _prune(features: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, rule: Rule) -> Rule:
    """Drop final conditions while that does not make the rule worse on texts held back from growing."""

    def worth(shorter: Rule) -> float:
        hit = rows & matches(features, shorter)
        return ((hit & bad).sum() - (hit & ~bad).sum()) / hit.sum() if hit.any() else -1.0

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())


def accepts(rules: list[Rule], statistics: str) -> Column:
    """The rules in order as one conditional expression over a statistics column: the first that fits rejects."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        fits = F.lit(True)
        for c in rule:
            top, bottom = (F.col(f"{statistics}.{s}") for s in FEATURES[c.feature])
            value = top / F.greatest(bottom, F.lit(1))
            fits &= value > c.threshold if c.above else value <= c.threshold
        verdict = verdict.when(fits, False)
    return verdict.otherwise(True)


def judge(docs: DataFrame, rules: list[Rule], name: str = "quality_check") -> DataFrame:
    """Add struct column ``name``: the statistics, ``base_failed`` and ``kept``; all rows and columns stay.

    Too few words or too many repeated ones fail the base check. ``kept`` is
    false for these and for texts that a rule rejects.
    """
    failed = (F.col(f"{name}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{name}.n_repeat_words") > MAX_REPEAT_PERCENT * F.col(f"{name}.n_words")
    )
    kept = ~failed & accepts(rules, name)
    return with_statistics(docs, name).withColumn(name, F.col(name).withField("base_failed", failed).withField("kept", kept))
