"""Language identification by held-out accuracy, and its defined results for odd rows."""

import os

from chainlens.llm.language_id import identify_languages, keep_identified


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    rows = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 100 and sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(i, ("the of and which " if i % 2 else "der und nicht die ") * 5, "en" if i % 2 else "de", "x") for i in range(60)]
    rows += [(100, None, "en", "x"), (101, "", None, "x"), (102, "12 + 34!", "en", "x"), (None, "the and of", None, None),
             (103, "der und " * 200_000, None, "x"), (103, "der und " * 3, None, "x")]
    df = spark.createDataFrame(rows, schema)
    out = {(r.doc_id, r.lang_pred) for r in identify_languages(df).collect()}
    assert {(100, "und"), (101, "und"), (102, "und"), (None, "en"), (103, "de")} <= out
    kept = keep_identified(df)
    assert kept.columns == df.columns and kept.count() == len(rows) - 3
    assert identify_languages(df.limit(0)).collect() == []
    assert {r.lang_pred for r in identify_languages(df.where("lang is null")).collect()} == {"und"}


def test_without_any_language_to_learn_only_unreadable_texts_go(spark):
    rows = [(1, "the of and", None), (2, "это слово", None), (3, None, None), (4, "", None), (5, "12 + 34!", None)]
    kept = keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert kept.columns == ["doc_id", "text", "lang"] and {r.doc_id for r in kept.collect()} == {1, 2}
