"""Memory of language vectors and the size of a mix, on extreme inputs that the tests make up."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tripworks.llm import language_id, mixing


def test_many_letters_take_bounded_memory(monkeypatch):
    rng = random.Random(1)
    text = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(700_000))  # 2 MB
    tracemalloc.start()
    found, letters = language_id.Encoder().vectors(pa.array([text, "short"]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6 and letters.tolist() == [700_000, 5] and np.isfinite(found).all()


def test_slices_of_grams_add_up(monkeypatch):
    texts = pa.array(["some words of a text", "andere Wörter", "x", ""])
    whole, _ = language_id.Encoder().vectors(texts)
    monkeypatch.setattr(language_id, "GRAMS", 3)
    assert np.allclose(language_id.Encoder().vectors(texts)[0], whole, atol=1e-3)


def test_tiny_source_with_a_great_weight(spark):
    docs = spark.createDataFrame([(1, "x", "tiny")] + [(i, "y" * 50_000, "large") for i in range(2, 200)], "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("tiny", 1.0), ("large", 1.0)], "source string, weight double")
    copies = mixing.mix(docs, weights, repeats=1000).where("source = 'tiny'").count()
    assert 800 < copies < 1200
