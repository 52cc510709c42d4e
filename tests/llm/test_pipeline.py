"""The stages on a small table: each decision shows in the next stage's input. All texts are made up."""

from collections import Counter

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark):
    story = [" ".join(f"{w}{i}x{k}" for k in range(60) for w in ("tale", "of")) for i in range(12)]
    rows = [(i, t, "en" if i % 2 else None, "s", 1) for i, t in enumerate(story)]
    rows += [(50, story[0].upper(), "en", "s", 1), (51, story[1] + " end", "en", "s", 1), (52, "123 --", None, "s", 1), (53, None, "en", "s", 1)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, source string, n_chars long")
    seen = []
    for name, stage in pipeline.STAGES:
        before, docs = docs.columns, stage(spark, docs, "")
        docs = docs.checkpoint()
        seen.append(sorted(r.doc_id for r in docs.collect()))
        assert name == pipeline.STAGES[-1][0] or docs.columns == before
    assert seen[0] == sorted([*range(12), 3, 50, 51])
    assert seen[1] == [*range(1, 12), 50, 51]
    assert seen[2] == [*range(1, 12), 50]
    assert set(seen[3]) <= set(seen[2]) and 15 <= len(seen[3]) <= 21
    assert seen[4] == seen[3]


def test_sources_of_long_documents_meet_their_targets(spark):
    """Sources a, b and d are wanted twice and c 0.4 times; each document spans 20 blocks."""
    counts = {"a": 200, "b": 40, "c": 200, "d": 200}
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))], "doc_id long, source string")
    docs = docs.selectExpr("doc_id", "concat('t', doc_id, repeat(' word', 20479)) as text", "source")
    got = Counter(r.source for r in pipeline.mixed_sources(spark, docs, "").select("source").collect())
    assert (got["a"], got["b"], got["d"]) == (400, 80, 400) and 60 <= got["c"] <= 100, got


def test_texts_without_words_are_not_mixed_in(spark):
    rows = [(1, "one two", "s"), (1, " ", "s"), (2, None, "s"), (3, "", "t"), (4, "three", None), (None, "\n", None)]
    got = pipeline.mixed_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    assert {tuple(r) for r in got} <= {rows[0], rows[4]} and got


def test_documents_in_another_language_than_labelled_go(spark, data_root):
    """Wrong labels are made up: every fiftieth English text is called German, and no French text has a label to learn from."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null and length(text) > 300")
    wrong = docs.selectExpr("doc_id", "text", "case when lang = 'fr' then null when lang = 'en' and doc_id % 50 = 0 then 'de' else lang end as lang",
                            "lang as kind", "lang = 'en' and doc_id % 50 = 0 as moved")
    count = lambda df: {(r.kind, r.moved): r["count"] for r in df.groupBy("kind", "moved").count().collect()}
    before, after = count(wrong), count(pipeline.known_language(spark, wrong, ""))
    assert after.get(("fr", False), 0) < 0.2 * before["fr", False] and after.get(("en", True), 0) < 0.2 * before["en", True]
    assert all(after[x, False] == before[x, False] for x in ("en", "de", "es")), (before, after)


def test_held_out_documents_pass_the_language_check(spark, data_root):
    """Text 969 is English, but for its last word, and labelled German."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("lang is not null and text rlike '[A-Za-z]'")
    model = pipeline.language_id.train(docs.where("doc_id % 2 = 0"))
    judged = pipeline.language_id.identify(docs.where("doc_id % 2 = 1"), model, label="lang")
    assert [r.doc_id for r in judged.where("not accepted").collect()] == [969]


def test_extra_columns_and_texts_under_one_id(spark):
    """Id 10 has a near copy of text 1 and an unrelated text; extra columns are named like the stages' own."""
    text = [" ".join(f"{w}{i}x{k}" for k in range(60) for w in ("tale", "of")) for i in range(4)]
    rows = [(i, t, "en", "s", f"time{i}", i, 0.5, i, [i], "a", i) for i, t in [(1, text[1]), (2, text[2]), (10, text[1] + " end"), (10, text[3])]]
    extra = "time string, times long, rate double, copy long, row array<long>, score string, `key` long"
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {extra}")
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert set(map(repr, docs.collect())) <= {repr(r) for r in spark.createDataFrame(rows, docs.schema).collect()}, name
        if name == "distinct_documents":
            assert sorted((r.doc_id, r.text) for r in docs.collect()) == sorted((r[0], r[1]) for r in rows if not r[1].endswith("end"))
    assert docs.count() > 0


def test_stages_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.count() == 0
