"""Language identification: held-out accuracy and odd texts."""

from pyspark.sql import functions as F

from pnlforge.llm.language_id import fit, predict, predicted_languages


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = predicted_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(docs, "doc_id")
    right, total = got.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 150 and right / total > 0.97


def test_odd_texts(make_docs):
    docs = make_docs([(1, "the cat sat on the mat", "en"), (2, "die Katze saß auf der Matte", "de"), (3, None, "en"), (4, "12 34 !", None),
                      (5, "", "de"), (6, "die saß der", None), (7, "the mat " * 50_000, None), (7, "the mat", None)])
    got = sorted((r.doc_id, r.lang_pred) for r in predict(docs, fit(docs)).collect())
    assert got == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "de"), (7, "en"), (7, "en")]
    scores = {r.doc_id: r.score for r in predict(docs, fit(docs)).collect()}
    assert scores[3] == 0 and all(0 <= s <= 1 for s in scores.values())
    nothing = fit(docs.where("lang is null"))
    assert {(r.lang_pred, r.score) for r in predict(docs, nothing).collect()} == {("und", 0.0)}
    assert predict(make_docs([]), nothing).count() == 0
