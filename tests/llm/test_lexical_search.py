"""Ranked search against a plain scorer; all texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tripworks.llm.lexical_search import WORD, search

DOCS = "doc_id bigint, text string, score string"
ITEMS = "item_id bigint, text string"


def terms(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def plain(docs, items, most):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n, words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(x for _, c in counts for x in c)
    out = []
    for item in {i for i, _ in items}:
        asked = {x for i, text in items if i == item for x in terms(text)}
        scores = []
        for i, c in counts:
            if i is None:
                continue
            m = 50 + 50 * sum(c.values()) * n // words if words else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[x] + 1))) * (10**9 * c[x] // (1000 * c[x] + 20 * m)) for x in asked if x in c)
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


WORDS = ["Alpha", "beta", "Öl", "öl", "x-ray", "漢字", "gamma,delta", "beta.", "ß", "42", "naïve", "alphabet"]


@pytest.mark.parametrize("terms_at_once", [200_000, 5])
def test_same_ranking_as_a_plain_scorer(spark, terms_at_once):
    docs = [(i, " ".join(WORDS[(i * k + k * k) % len(WORDS)] for k in range(i % 9 + 1))) for i in range(60)]
    docs += [(60, docs[3][1]), (60, docs[3][1]), (61, ""), (62, None), (63, "!? \x7f"), (None, "alpha beta"), (64, "beta " * 30_000)]
    items = [(1, "alpha BETA beta"), (2, "ÖL 漢字, x"), (3, None), (4, ""), (5, "missing"), (6, "delta 42"), (6, "naïve"), (None, "ß")]
    found = search(spark.createDataFrame([(*x, "kept apart") for x in docs], DOCS).repartition(5), spark.createDataFrame(items, ITEMS), 7, terms_at_once)
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, items, 7)


@pytest.mark.parametrize("docs,items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_find(spark, docs, items):
    found = search(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, ITEMS))
    assert found.collect() == [] and found.columns == ["item_id", "rank", "doc_id", "score"]
