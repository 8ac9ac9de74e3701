"""The corpus pipeline on a few made-up documents, with one case for every stage."""

import corpus_pipeline
from corpus_pipeline import STAGES, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark, tmp_path):
    prose = [" ".join(f"{w}{i}" for w in ("river", "house", "green", "walks", "under")) for i in range(40)]
    passage = "which of these twelve small words stands in the public test set"
    docs = [(1, "1234 !!", None), (2, " ".join(prose), "en"), (3, "  ".join(prose), None), (4, " ".join(prose) + " end", "en"),
            (5, f"before it {passage} and after it comes more of the text that is clean", "en"), (6, passage, "en"), (7, None, "en")]
    spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in docs], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left, table = [], spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert dict(table.dtypes) == dict(spark.createDataFrame([], COLUMNS).dtypes)
        left.append(sorted(r.doc_id for r in table.collect()))
    assert left == [[2, 3, 4, 5, 6], [3, 4, 5, 6], [3, 5, 6], [3, 5]]
    assert "before it  and after" in {r.doc_id: r.text for r in table.collect()}[5]
    pieces = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {3, 5} and len({r.sequence_id for r in pieces}) == 1


def test_documents_without_any_label_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None, "s", 10), (2, "12 !", None, "s", 4), (3, None, None, "s", 0), (4, "слова", None, "s", 5)], COLUMNS)
    assert sorted((r.doc_id, r.lang) for r in corpus_pipeline.with_language(spark, docs, "").collect()) == [(1, None), (4, None)]


def test_other_text_under_the_id_of_a_copy_stays(spark):
    docs = spark.createDataFrame([(0, "one text", "en", "s", 8), (1, "one text", "en", "s", 8), (1, "another", "en", "s", 7)], COLUMNS)
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        assert sorted((r.doc_id, r.text) for r in stage(spark, docs, "").collect()) == [(0, "one text"), (1, "another")]


def test_one_row_of_repeated_rows_stays(spark):
    rows = [(None, "one  text", "en", "s", 9), (None, "one text ", "en", "s", 9), (None, "another text", "en", "s", 12)] * 3 + [(4, "third", "en", "s", 5)] * 2
    docs = spark.createDataFrame(rows, COLUMNS)
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        assert sorted(r.text.replace(" ", "") for r in stage(spark, docs, "").collect()) == ["anothertext", "onetext", "third"]


def test_own_columns_survive(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", "en", "s", 10, 0.123, 7)], COLUMNS + ", score double, n_words long")
    spark.createDataFrame([(1, "other")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in STAGES[:-1]:
        assert [tuple(r) for r in stage(spark, docs, str(tmp_path)).collect()] == [(1, "some words", "en", "s", 10, 0.123, 7)]


def test_empty_documents(spark, tmp_path):
    table = spark.createDataFrame([], COLUMNS)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table, str(tmp_path)).count() == 0
