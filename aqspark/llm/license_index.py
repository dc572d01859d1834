"""Licence texts and notices in files, found by their rarest words.

A template's key phrase must be in a file in full, so every template is looked
up by the one word of its key phrase that the fewest files hold. Where that word
stands in a file, the template's other words are expected at fixed distances;
the share found in place is the match's score. Every step is a DataFrame
expression, and the templates are a constant map from looked-up words to texts,
so hundreds of full licence texts make the plan no longer.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """Words in lower case; ``key`` lies within ``text`` and must match whole, ``share`` of the rest suffices."""

    label: str
    text: str
    key: str
    share: float = 0.8


def phrase(label: str, text: str) -> Template:
    return Template(label, text, text, 1.0)


# Names of licences; a file mentions a licence where one stands.
PHRASES = (
    phrase("gpl", "gnu general public license"),
    phrase("apache", "apache license"),
    phrase("cc-by", "cc by"),
    phrase("mit", "mit license"),
)

# Further names, and opening sentences of well-known licence texts.
TEMPLATES = (
    phrase("lgpl", "gnu lesser general public license"),
    phrase("agpl", "gnu affero general public license"),
    phrase("mpl", "mozilla public license"),
    phrase("cc-by-nc", "cc by nc"),
    phrase("cc-by-sa", "cc by sa"),
    phrase("cc0", "cc0 1 0 universal"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "hereby granted free of charge",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "source and binary forms",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "with or without fee",
    ),
    Template(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
)

# Letters, digits and everything beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def words_of(text: Column) -> Column:
    """All words in lower case; none for NULL."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0)


# A map of all templates is part of every task.
MOST_TEMPLATES = 5000


def templates_from(table: DataFrame) -> list[Template]:
    """Templates from a table with ``label``, ``text``, ``key`` and ``share`` (NULL: 0.8), such as one of full licence texts.

    Texts and key phrases are read like files, so case and punctuation don't
    matter. More than ``MOST_TEMPLATES`` rows, or a text that doesn't hold its
    key phrase, raise a ValueError.
    """
    plain = lambda name: F.array_join(words_of(F.col(name)), " ").alias(name)
    share = F.coalesce(F.col("share").cast("double"), F.lit(0.8)).alias("share")
    rows = table.select("label", plain("text"), plain("key"), share).orderBy("label", "text", "key").limit(MOST_TEMPLATES + 1).collect()
    if len(rows) > MOST_TEMPLATES:
        raise ValueError(f"more than {MOST_TEMPLATES} templates")
    for row in rows:
        if not row.key or f" {row.key} " not in f" {row.text} ":
            raise ValueError(f"the text of {row.label} does not hold its key phrase")
    return [Template(*row) for row in rows]


def rarest_words(docs: DataFrame, templates: Sequence[Template]) -> dict[Template, int]:
    """For each template the place in its text of the key phrase's word with the highest IDF over all documents."""
    vocabulary = sorted({w for t in templates for w in t.key.split()})
    found = F.array_distinct(F.filter(words_of(F.col("text")), lambda w: w.isin(vocabulary)))
    counts = dict(docs.select(F.explode(found).alias("word")).groupBy("word").count().collect())
    rarity = lambda words: min(range(len(words)), key=lambda i: (counts.get(words[i], 0), i))
    return {t: key_place(t) + rarity(t.key.split()) for t in templates}


def key_place(template: Template) -> int:
    """The first word of the key phrase, counted in the template's text."""
    expected, key = template.text.split(), template.key.split()
    return next(i for i in range(len(expected)) if expected[i : i + len(key)] == key)


def scan(docs: DataFrame, templates: Sequence[Template] = (*PHRASES, *TEMPLATES), name: str = "licenses") -> DataFrame:
    """Add struct column ``name`` with ``n_words`` and ``matches``; all rows and other columns stay.

    A match has the template's number ``template``, its ``label``, its first
    word ``start`` (from 0), ``n_words`` and ``score`` (share of its words in
    place). Matches are ordered by template, then place. A NULL or empty text
    has none. One pass over the texts counts in how many files the key phrases'
    words occur, a second looks for matches; nothing else is shuffled.
    """
    words_looked_up, postings = _postings(templates, rarest_words(docs, templates))

    def inspect(words: Column) -> Column:
        places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(words_looked_up), F.struct(w.alias("word"), i.alias("at")))), lambda p: p.isNotNull())
        matches = F.flatten(F.transform(places, lambda p: F.transform(postings[p["word"]], lambda t: _line_up(words, p["at"], t))))
        good = F.array_sort(F.filter(matches, lambda m: m["score"] >= m["share"]))
        shown = F.transform(good, lambda m: F.struct(*(m[f].alias(f) for f in ("template", "label", "start", "n_words", "score"))))
        return F.struct(F.size(words).cast("long").alias("n_words"), shown.alias("matches"))

    return docs.withColumn(name, F.transform(F.array(words_of(F.col("text"))), inspect)[0])


def _postings(templates: Sequence[Template], lookup: dict[Template, int]) -> tuple[list[str], Column]:
    """The words to look up, and a constant map from each to its templates and the word's place in them."""
    looked_up = lambda entry: entry[1].text.split()[lookup[entry[1]]]
    split = lambda text: F.split(F.lit(text), " ")
    words, lists = [], []
    for word, entries in groupby(sorted(enumerate(templates), key=looked_up), looked_up):
        words.append(word)
        lists.append(
            F.array(
                *(
                    F.struct(
                        F.lit(number).alias("template"),
                        F.lit(t.label).alias("label"),
                        F.lit(float(t.share)).alias("share"),
                        F.lit(lookup[t]).alias("at"),
                        F.lit(key_place(t)).alias("key_at"),
                        split(t.key).alias("key"),
                        split(t.text).alias("words"),
                    )
                    for number, t in entries
                )
            )
        )
    return words, F.map_from_arrays(F.array(*map(F.lit, words)), F.array(*lists))


def _line_up(words: Column, at: Column, template: Column) -> Column:
    """The match of a template whose looked-up word stands at ``at``; NULL if its key phrase isn't whole there."""
    start, length = at - template["at"], F.size(template["words"])
    key_start = start + template["key_at"]
    whole = (key_start >= 0) & (F.slice(words, F.greatest(key_start, F.lit(0)) + 1, F.size(template["key"])) == template["key"])
    # A file may begin in the middle of a template.
    missing = F.greatest(-start, F.lit(0))
    there = F.slice(words, start + missing + 1, length - missing)
    same = F.zip_with(there, F.slice(template["words"], missing + 1, length), lambda a, b: a == b)
    match = F.struct(
        template["template"].alias("template"),
        template["label"].alias("label"),
        start.alias("start"),
        length.alias("n_words"),
        (F.size(F.filter(same, lambda s: s)) / length).alias("score"),
        template["share"].alias("share"),
    )
    return F.when(whole, match)
