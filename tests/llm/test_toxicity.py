"""Toxicity scores on few labels and odd rows; all texts are made up for the tests."""

from __future__ import annotations

import pytest

from tripworks.llm import toxicity

DOCS = "doc_id bigint, text string, score string"
LABELS = "doc_id bigint, toxic int"


def scores(spark, docs, labels):
    frame, known = spark.createDataFrame([(*x, "an own column") for x in docs], DOCS), spark.createDataFrame(labels, LABELS)
    examples = toxicity.learn(frame, toxicity.choose_examples(frame, known))
    return {x.doc_id: x.score for x in toxicity.score(frame, examples).collect()}


@pytest.mark.parametrize("n", [0, 1, 12])
def test_few_labels(spark, n):
    docs = [(i, f"word{i} other") for i in range(20)] + [(20, None), (21, ""), (22, "long " * 50_000)]
    found = scores(spark, docs, [(i, i % 2) for i in range(n)])
    assert len(found) == 23 and all(0 <= x <= 1 for x in found.values())
    assert n or set(found.values()) == {0.5}


def test_empty_tables(spark):
    assert scores(spark, [], []) == {}


def test_chosen_examples_are_broadcast(spark, capsys):
    docs = spark.createDataFrame([(1, "a", "")], DOCS)
    toxicity.choose_examples(docs, spark.createDataFrame([(1, 1)], LABELS)).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_repeated_texts_and_ties_score_alike(spark):
    docs = [(i, "vile nasty brute" if i % 2 else "kind calm friend") for i in range(200)] + [(i, "vile brute") for i in (300, 301)]
    found = scores(spark, docs, [(i, i % 2) for i in range(150)])
    assert found[300] == found[301] == pytest.approx(found[199], abs=0.2) and found[199] > 0.5 > found[198]
