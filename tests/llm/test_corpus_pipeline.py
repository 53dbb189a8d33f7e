"""Stages of the corpus pipeline on odd rows; all texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string"


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "漢字", None), (3, "12 !?", None), (4, "", None), (5, None, None)], DOCS)
    assert {tuple(x) for x in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {(1, "some words", None), (2, "漢字", None)}


def test_one_row_of_each_group_of_copies_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in "abcde"]
    near = texts[0] + " more"
    rows = [(1, texts[0]), (2, near), (2, texts[1]), (3, texts[2]), (3, texts[2]), (None, texts[3]), (None, texts[3]),
            (None, texts[2]), (None, texts[4]), (5, ""), (5, ""), (6, None)]
    docs = spark.createDataFrame([(*x, "en") for x in rows], DOCS).repartition(3)
    kept = [(x.doc_id, x.text) for x in corpus_pipeline.keep_one_near_copy(spark, docs, "").collect()]
    want = [(1, texts[0]), (2, texts[1]), (3, texts[2]), (None, texts[3]), (None, texts[4]), (5, ""), (5, ""), (6, None)]
    assert sorted(kept, key=str) == sorted(want, key=str)


def test_columns_with_names_of_the_stages_are_kept(spark):
    own = {"score": "s", "lang_pred": "p", "row_key": "k", "doc": "d", "copies": "c", "component_id": "i", "first": "f", "copy": "y", "place": "z"}
    text = "one document with quite a few plain words in it"
    rows = [(i, text if i < 3 else f"{text} {i} " * i, "en", "web", *own.values()) for i in range(1, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{x} string" for x in own))
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.keep_one_near_copy, corpus_pipeline.mix_sources):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert {tuple(x)[4:] for x in found.collect()} <= {tuple(own.values())}


def test_leaks_are_dropped_and_odd_rows_stay(spark, scratch):
    item = " ".join(f"term{i}" for i in range(40))
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"before {item} after", "en"), (2, "other words entirely", "en"), (3, None, None), (None, "", "en")], DOCS)
    assert {x.doc_id for x in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()} == {2, 3, None}
