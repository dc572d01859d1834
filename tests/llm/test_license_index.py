"""Licence matches against a plain search of every position."""

from __future__ import annotations

import random
import re

import pytest

from aqspark.llm import license_index as li

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_matches(text, templates):
    words = WORD.findall((text or "").translate(LOWER))
    out = []
    for number, t in enumerate(templates):
        expected, key = t.text.split(), t.key.split()
        key_at = next(i for i in range(len(expected)) if expected[i : i + len(key)] == key)
        for start in range(-len(expected), len(words)):
            at = lambda i: words[start + i] if 0 <= start + i < len(words) else None
            share = sum(at(i) == w for i, w in enumerate(expected)) / len(expected)
            if share >= t.share and all(at(key_at + i) == w for i, w in enumerate(key)):
                out.append((number, t.label, start, len(expected), round(share, 9)))
    return len(words), out


def invented_files(seed):
    rng = random.Random(seed)
    templates = (*li.PHRASES, *li.TEMPLATES)
    rows = [(1, None), (2, ""), (3, "GNU"), (4, "by CC-BY, cc_by; CC  BY 4.0 cc-byé"), (5, "Apache\x00License apachelicense APACHE\x7fLICENSE")]
    for doc_id in range(10, 80):
        parts = [rng.choice(["so", "By", "public", "Ünï", "42", "license"]) for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            notice = rng.choice(templates).text.split()
            parts[len(parts) // 2 : len(parts) // 2] = notice if rng.random() < 0.6 else [w for w in notice if rng.random() < 0.98]
        rows.append((doc_id, rng.choice([" ", "-", ".\n"]).join(w.title() if rng.random() < 0.3 else w for w in parts)))
    return rows


def test_names_match_a_plain_search(documents):
    rows = invented_files(1)
    out = li.scan(documents(rows), li.PHRASES, name="kept").select("doc_id", "kept.*", "source").collect()
    got = {r.doc_id: (r.n_words, [tuple(m) for m in r.matches]) for r in out}
    assert got == {i: plain_matches(t, li.PHRASES) for i, t in rows}
    assert {r.source for r in out} == {"y"}


def test_templates_are_found_where_their_rarest_word_is_in_place(documents):
    rows = invented_files(2)
    templates = (*li.PHRASES, *li.TEMPLATES)
    docs = documents(rows)
    rarest = li.rarest_words(docs, templates)
    want = {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        count, found = plain_matches(text, templates)
        in_place = lambda m: words[m[2] + rarest[templates[m[0]]]] == templates[m[0]].text.split()[rarest[templates[m[0]]]] if 0 <= m[2] + rarest[templates[m[0]]] < len(words) else False
        want[doc_id] = (count, [m for m in found if in_place(m)])
    out = li.scan(docs, templates).select("doc_id", "licenses.*").collect()
    assert {r.doc_id: (r.n_words, [(*m[:4], round(m.score, 9)) for m in r.matches]) for r in out} == want
    assert {m[1] for _, found in want.values() for m in found} >= {"bsd", "mit", "isc", "gpl"}


def test_texts_with_single_words_missing_or_changed_are_found(documents):
    templates = (*li.PHRASES, *li.TEMPLATES)
    rows = invented_files(3)
    for t in li.TEMPLATES:
        words = t.text.split()
        rows += [(1000 + len(rows), " ".join([*words[:i], "other", *words[i + 1 :]])) for i in range(len(words))]
    out = li.scan(documents(rows), templates).select("doc_id", "licenses.*").collect()
    got = {r.doc_id: (r.n_words, [(*m[:4], round(m.score, 9)) for m in r.matches]) for r in out}
    assert got == {i: plain_matches(t, templates) for i, t in rows}


def test_a_word_that_no_file_holds_hides_no_template(documents):
    text = next(t.text for t in li.TEMPLATES if t.label == "unlicense").replace("domain", "sphere")
    (row,) = li.scan(documents([(1, text)])).select("licenses.matches").collect()
    assert [m.label for m in row.matches] == ["unlicense"]


def test_hundreds_of_long_templates_from_a_table(spark, documents):
    rng = random.Random(4)
    # Licence texts made up for the test.
    vocabulary = [f"term{i}" for i in range(3000)]
    texts = [[rng.choice(vocabulary) for _ in range(400)] for _ in range(300)]
    table = spark.createDataFrame([(f"l{i}", ", ".join(t).title(), "-".join(t[200:204]), None) for i, t in enumerate(texts)], "label string, text string, key string, share double")
    changed = [w if i % 10 or 200 <= i < 204 else "other" for i, w in enumerate(texts[7])]
    rows = [(1, " ".join(["x", *texts[299], "y"])), (2, " ".join(changed)), (3, " ".join(texts[5][150:])), (4, " ".join([*texts[8][:201], *texts[8][202:]]))]
    out = li.scan(documents(rows), li.templates_from(table)).select("doc_id", "licenses.matches").collect()
    assert {r.doc_id: [(m.label, m.start, m.n_words, round(m.score, 4)) for m in r.matches] for r in out} == {
        1: [("l299", 1, 400, 1.0)],
        2: [("l7", 0, 400, 0.9025)],
        3: [],
        4: [],
    }


def test_a_template_without_its_key_phrase_is_refused(spark):
    table = spark.createDataFrame([("a", "some licence text", "licence texts", 0.9)], "label string, text string, key string, share double")
    with pytest.raises(ValueError, match="key phrase"):
        li.templates_from(table)


def test_no_documents(documents):
    assert li.scan(documents([])).collect() == []
