"""The filter in front of joins keeps every picked document and few others."""

from __future__ import annotations

from tripworks.llm.sieve import sifted


def test_sieve_keeps_all_picked_rows_and_few_others(spark):
    documents = spark.range(-20_000, 20_000).selectExpr("cast(id as int) as doc_id", "concat('text ', id) as text")
    picked = spark.range(-20_000, 20_000, 7).selectExpr("id as doc_id")
    kept = {x.doc_id for x in sifted(documents, picked).select("doc_id").collect()}
    want = set(range(-20_000, 20_000, 7))
    assert want <= kept and len(kept - want) < 50


def test_sieve_of_nothing_keeps_nothing(spark):
    documents = spark.createDataFrame([(1, "a"), (None, None)], "doc_id bigint, text string")
    assert sifted(documents, documents.where("false").select("doc_id")).count() == 0
    assert sifted(documents.where("false"), documents.select("doc_id")).count() == 0
