"""The corpus pipeline on small tables: stages keep the table's columns, and clean documents go through unharmed."""

from __future__ import annotations

import random

import corpus_pipeline


def invented_tables(spark, folder):
    """Made-up documents: good ones, shouting ones, edited copies, one with a benchmark item, one with a repeated passage."""
    rng = random.Random(9)
    syllables = ["ka", "lo", "mi", "tu", "re", "san", "vor", "ne", "qui", "bel"]
    words = lambda n: [rng.choice(syllables) + rng.choice(syllables) + rng.choice(syllables) for _ in range(n)]
    sentence = lambda n: " ".join(words(n)).capitalize() + "."
    item, passage = sentence(30), sentence(60)
    good = [(i, "\n".join(sentence(25) for _ in range(6))) for i in range(60)]
    bad = [(i, " ".join(w.upper() + "!!$$" for w in words(90))) for i in range(100, 160)]
    copies = [(200 + i, good[i][1].replace(".", "!", 1)) for i in range(5)]
    others = [(300, sentence(80) + " " + item + " " + sentence(80)), (301, passage + " " + sentence(120)), (302, sentence(120) + " " + passage)]
    rows = [(i, t, "en", "s", len(t)) for i, t in [*good, *bad, *copies, *others]] + [(400, None, None, None, None), (401, "", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    marks = [(i, int(i < 100), 0) for i, _ in [*good, *bad]]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return dict(good), dict(others), passage


def test_stages(spark, tmp_path):
    good, others, passage = invented_tables(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs_after.columns == docs.columns
        docs = docs_after
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert set(left[0]) == {*good, *range(200, 205), *others}
    assert set(left[1]) == {*good, *others}
    assert left[2][302] == others[302].removesuffix(passage) and left[2][301] == others[301]
    assert left[3] == {i: t for i, t in left[2].items() if i != 300}
    assert {i: left[3][i] for i in good} == good


def test_run_packs_what_is_left(spark, tmp_path):
    good, others, _ = invented_tables(spark, tmp_path)
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in out.collect()} == {*good, 301, 302}


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_sentences(seed, count):
    """Made-up texts without anything in common."""
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(40)) for _ in range(count)]


def test_near_duplicates_keep_one_row_per_id_and_all_without_id(spark, tmp_path):
    one, two, three, four = invented_sentences(1, 4)
    rows = [(1, one, "en", "a", 0)] * 3 + [(2, one, "en", "b", 0)] * 2 + [(3, two, "en", "c", 0), (3, None, "en", "d", 0)]
    rows += [(None, three, "en", "e", 0), (None, four, "de", "f", 0)]
    out = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted(r.source for r in out.collect()) == ["a", "c", "e", "f"]


def test_cut_text_stays_with_its_row(spark, tmp_path):
    passage, *own = invented_sentences(2, 6)
    ids = [1, 2, 2, 2, None, None]
    rows = [(i, f"{passage}{number}{text}", "en", text[:7], 0) for number, (i, text) in enumerate(zip(ids, [*own, own[0][::-1]]))]
    rows.append((2, rows[1][1], "en", "again", 0))
    out = corpus_pipeline.cut_repeated_text(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    want = [(i, t if i == 1 else t.removeprefix(passage), s) for i, t, _, s, _ in rows]
    assert sorted((r.source, r.text, r.doc_id, r.n_chars) for r in out) == sorted((s, t, i, len(t)) for i, t, s in want)


def test_leaks_without_id_are_dropped(spark, tmp_path):
    item, one, two = invented_sentences(3, 3)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{one} {item}", "en", "leak", 0), (None, two, "en", "clean", 0), (5, item, "en", "leak", 0), (6, one, "en", "clean", 0)]
    out = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert [r.source for r in out] == ["clean", "clean"]


def test_columns_named_like_those_of_the_stages_stay(spark, tmp_path):
    good, others, _ = invented_tables(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").selectExpr("*", "doc_id AS quality_check", "doc_id AS Leak_Name")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    rows = docs.collect()
    assert {r.doc_id for r in rows} == {*good, 301, 302}
    assert all(r.quality_check == r.Leak_Name == r.doc_id for r in rows)
