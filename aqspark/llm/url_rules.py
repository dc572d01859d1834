"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule names a host and the beginning of a path, like ``example.org/news/``. It
fits all URLs of the host and its subdomains whose path starts that way; the
longest fitting rule decides. The rules' 64-bit digests lie in one sorted array
in a file that Spark hands to every worker. Workers map it into memory, probe
it for a whole batch of URLs at once, and compare the stored text of each hit,
so that equal digests of different texts cannot mix up rules.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

VERDICTS = ("allow", "block")

RESULT = "page_id bigint, url string, host string, path string, rule string, verdict string"

LOWER = {c: c + 32 for c in range(65, 91)}


class RuleFiles(NamedTuple):
    """Names of the files that hold the rules, and the lengths their paths have."""

    name: str
    path_lengths: tuple[int, ...]


class RuleArrays(NamedTuple):
    digests: np.ndarray
    ends: np.ndarray
    blocks: np.ndarray
    text: np.ndarray

    def stored(self, at: int) -> bytes:
        return self.text[self.ends[at] : self.ends[at + 1]].tobytes()


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))


def publish_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> RuleFiles:
    """Write ``(verdict, rule)`` pairs as sorted arrays and give the files to every worker.

    A rule is a host, then a path from its first ``/`` on. The last verdict of
    a repeated rule counts.
    """
    verdicts = {}
    for verdict, rule in rules:
        if verdict not in VERDICTS or "/" not in rule:
            raise ValueError(f"not a rule: {verdict} {rule}")
        verdicts[rule] = verdict
    ordered = sorted(verdicts, key=digest)
    encoded = [rule.encode() for rule in ordered]
    arrays = RuleArrays(
        np.array([digest(rule) for rule in ordered], np.uint64),
        np.cumsum([0, *map(len, encoded)]),
        np.array([verdicts[rule] == "block" for rule in ordered], bool),
        np.frombuffer(b"".join(encoded), np.uint8),
    )
    name = f"url-rules-{uuid.uuid4().hex[:12]}"
    folder = Path(tempfile.mkdtemp(prefix="url-rules-"))
    for field, array in arrays._asdict().items():
        np.save(folder / f"{name}-{field}.npy", array)
        spark.sparkContext.addFile(str(folder / f"{name}-{field}.npy"))
    return RuleFiles(name, tuple(sorted({len(rule) - rule.index("/") for rule in verdicts})))


def open_rules(rules: RuleFiles) -> RuleArrays:
    """Map the arrays into memory, so that only the parts that are probed are read; without rules they have no bytes to map."""
    mode = "r" if rules.path_lengths else None
    return RuleArrays(*(np.load(SparkFiles.get(f"{rules.name}-{field}.npy"), mmap_mode=mode) for field in RuleArrays._fields))


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty for NULL or without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.split("?", 1)[0].split("#", 1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


def judge_urls(pages: DataFrame, rules: RuleFiles, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, the ``rule`` that decides (or NULL) and its ``verdict``.

    Of several rules that fit, the longest text wins, and of equally long ones
    that with the longest host. URLs without a rule, NULL ones too, get
    ``otherwise``. Only ``page_id`` and ``url`` are read.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = open_rules(rules)
        for batch in batches:
            parts = [split_url(url) for url in batch["url"].to_pylist()]
            found = decide(parts, arrays, rules.path_lengths)
            verdicts = [otherwise if at is None else VERDICTS[int(arrays.blocks[at])] for at in found]
            texts = [None if at is None else arrays.stored(at).decode() for at in found]
            hosts, paths = zip(*parts) if parts else ((), ())
            columns = [batch["page_id"].cast(pa.int64()), batch["url"], *(pa.array(c, pa.string()) for c in (hosts, paths, texts, verdicts))]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(judge, RESULT)


def decide(parts: list[tuple[str, str]], arrays: RuleArrays, path_lengths: tuple[int, ...]) -> list[int | None]:
    """The deciding rule's place in the arrays for each host and path."""
    owners, texts = [], []
    for row, (host, path) in enumerate(parts):
        beginnings = [path[:n] for n in path_lengths if n <= len(path)]
        while host and beginnings:
            owners += [row] * len(beginnings)
            texts += [host + beginning for beginning in beginnings]
            host = host.partition(".")[2]
    best: list[int | None] = [None] * len(parts)
    if not texts or not len(arrays.digests):
        return best
    wanted = np.array([digest(text) for text in texts], np.uint64)
    first = np.searchsorted(arrays.digests, wanted, "left")
    longest = [0] * len(parts)
    for at in np.flatnonzero(np.searchsorted(arrays.digests, wanted, "right") > first):
        row, text, place = owners[at], texts[at], int(first[at])
        while place < len(arrays.digests) and arrays.digests[place] == wanted[at]:
            # Longer hosts come first, so a later rule must be longer to win.
            if arrays.stored(place) == text.encode("utf-8", "surrogatepass") and len(text) > longest[row]:
                best[row], longest[row] = place, len(text)
            place += 1
    return best
