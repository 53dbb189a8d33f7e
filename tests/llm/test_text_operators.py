"""Text operators against brute force, exact round trips and held-out rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripworks.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    ngram_join,
    spot_signatures,
    substring_dedup,
    token_shards,
    toxicity,
    warc,
)
from tripworks.session import local_path, shared_dir

WORD = re.compile(r"[^\x20\x09-\x0d]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words_of(rng, n, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return words


def collection():
    """Originals, families of near copies, equal texts, shared passages and odd rows."""
    rng, texts = random.Random(5), []
    passage = words_of(rng, 70)
    for _ in range(25):
        base = words_of(rng, rng.randrange(60, 200))
        texts.append(base)
        texts += [edited(rng, base, rng.randrange(0, 7)) for _ in range(rng.randrange(0, 9))]
    texts += [words_of(rng, 40) + passage + words_of(rng, rng.randrange(0, 60)) for _ in range(12)]
    rows = [" ".join(x) for x in texts]
    rng.shuffle(rows)
    rows += ["", None, "  \n\t ", "one two", "One  two", "a b c d e", "A b\nc d e", "x" * 5000, "é ü 漢字 \x85 tail", "word " * 300]
    return [(i * 3, text, None, "s", None) for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(collection(), DOCS).repartition(5).cache()


def test_ngram_components_match_brute_force(documents):
    sets = {}
    for row in collection():
        words = WORD.findall(lower(row[1] or ""))
        sets[row[0]] = {tuple(words[i: i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        same = len(sets[a] & sets[b])
        if same and 100 * same >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.near_copies(documents).collect()}
    assert got == {i: (len(s), top(i)) for i, s in sets.items()}


def test_t_occurrence_finds_what_comparing_all_finds():
    rng = np.random.default_rng(3)
    base = np.arange(400, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, 60 + 10 * (i % 9), replace=False), base[:150]])) for i in range(80)]
    index = ngram_join.Index(sets)
    for grams in sets:
        want = [i for i, x in enumerate(sets) if 100 * len(np.intersect1d(grams, x)) >= 80 * len(np.union1d(grams, x))]
        assert ngram_join.t_occurrence(grams, index, 80).tolist() == want


def test_repeated_passages_match_brute_force(documents):
    first, want = {}, {}
    for doc_id, text, *_ in collection():
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i: i + 50]), doc_id) < doc_id:
                gone.update(range(i, i + 50))
        want[doc_id] = (len(words), len(gone), " ".join(x for i, x in enumerate(words) if i not in gone))
    got = {row.doc_id: (row.n_words, row.n_removed, row.text) for row in substring_dedup.without_repeats(documents).collect()}
    assert got == want and sum(x[1] for x in want.values()) > 1000


def test_resembling_lines_match_brute_force(spark):
    rng, lines = random.Random(8), []
    for _ in range(40):
        base = words_of(rng, rng.randrange(3, 30))
        lines += [base] + [edited(rng, base, rng.randrange(0, 4)) for _ in range(rng.randrange(0, 5))]
    rng.shuffle(lines)
    texts = ["\n".join(" ".join(x) for x in lines[i: i + 7]) for i in range(0, len(lines), 7)] + ["", None, "\n\n", "All rights", "all  Rights\n"]
    found, want = [], set()
    for i, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            a = set(WORD.findall(lower(line)))
            similar = lambda b: 100 * len(a & b) >= 80 * len(a | b)
            if a and any(similar(b) for b in found):
                want.add((i, number))
            found += [a] if a else []
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    assert {(x.doc_id, x.line) for x in line_dedup.resembling_lines(frame).collect()} == want
    kept = {x.doc_id: x.text for x in line_dedup.without_repeated_lines(frame).collect()}
    for i, text in enumerate(texts):
        assert kept[i] == (None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in want))


@pytest.mark.parametrize("percent", [67, 80])
def test_short_resembling_lines_match_brute_force(spark, percent):
    rng = random.Random(percent)
    lines = [set(rng.sample("abcdefghijklmnop", rng.randrange(1, 8))) for _ in range(150)] + [set("qrst"), set("qrstu")]
    want = {(i, 0) for i, a in enumerate(lines) if any(100 * len(a & b) >= percent * len(a | b) for b in lines[:i])}
    frame = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id bigint, text string")
    assert (151, 0) in want and {(x.doc_id, x.line) for x in line_dedup.resembling_lines(frame, percent).collect()} == want


def test_lines_that_resemble_none_take_little_room(spark):
    rng = random.Random(5)
    texts = ["\n".join(" ".join(f"{rng.getrandbits(28):07x}" for _ in range(60)) for _ in range(50)) for _ in range(80)]
    stored = lambda: sum(x.stat().st_size for x in Path(local_path(shared_dir(spark))).rglob("*.parquet"))
    before = stored()
    assert line_dedup.resembling_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).count() == 0
    assert stored() - before < sum(map(len, texts)) / 3


def test_lines_that_only_share_pairs_of_words_take_little_room(spark):
    rng = random.Random(9)
    texts = ["\n".join(" ".join(words_of(rng, 30, 600)) for _ in range(50)) for _ in range(120)]
    stored = lambda: sum(x.stat().st_size for x in Path(local_path(shared_dir(spark))).rglob("*.parquet"))
    before = stored()
    assert line_dedup.resembling_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).count() == 0
    assert stored() - before < 1.5 * sum(map(len, texts))


@pytest.mark.parametrize("few", [2, 5, 40])
def test_similar_lines_meet_whether_few_or_many_have_a_pair(spark, monkeypatch, few):
    monkeypatch.setattr(line_dedup, "FEW", few)
    monkeypatch.setattr(line_dedup, "CHUNK", 64)
    rng = random.Random(few)
    base, lines = words_of(rng, 24), []
    for _ in range(60):
        lines.append(set(edited(rng, base, rng.randrange(1, 6))))
    lines += [set(words_of(rng, 300)) for _ in range(3)]
    lines += [set(edited(rng, sorted(lines[-1]), 20)), set(edited(rng, sorted(lines[-2]), 60))]
    want = {(i, 0) for i, a in enumerate(lines) if any(100 * len(a & b) >= 80 * len(a | b) for b in lines[:i])}
    frame = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id bigint, text string")
    assert {(x.doc_id, x.line) for x in line_dedup.resembling_lines(frame).collect()} == want and 1 < len(want) < 62


@pytest.mark.parametrize("few", [4, 32])
def test_many_near_copies_of_a_line_make_few_rows(spark, monkeypatch, few):
    tables, write = {}, line_dedup.written

    def counted(frame, name):
        out = write(frame, name)
        tables[name] = out.count()
        return out

    monkeypatch.setattr(line_dedup, "written", counted)
    monkeypatch.setattr(line_dedup, "FEW", few)
    rng = random.Random(12)
    base = words_of(rng, 40)
    lines = [set(edited(rng, base, rng.randrange(1, 8))) for _ in range(300)]
    want = {i for i, a in enumerate(lines) if any(100 * len(a & b) >= 80 * len(a | b) for b in lines[:i])}
    frame = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id bigint, text string")
    assert {x.doc_id for x in line_dedup.resembling_lines(frame).collect()} == want and 100 < len(want) < 300
    assert max(tables.values()) < 6 * len(lines), tables


def test_pairs_of_several_lines_are_found_across_batches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CHUNK", 8)
    rng = random.Random(6)
    rows = [(b, [rng.randrange(-9, 9) for _ in range(5)], [rng.randrange(4) for _ in range(5)]) for b in [0, 1, 2] * 9]
    rows += [(3, [7], [1]), (3, [7], [1]), (3, [8], [2])]
    lines = {}
    for bucket, pairs, keys in rows:
        for pair, key in zip(pairs, keys, strict=True):
            lines.setdefault((bucket << 32) | pair % (1 << 32), set()).add(key)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        listed = spark.createDataFrame(rows, "bucket int, pairs array<int>, keys array<bigint>")
        got = {(x.pair, x.key) for x in line_dedup.met_pairs(listed, 2).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {(pair, key) for pair, keys in lines.items() if len(keys) > 1 for key in keys}


def test_texts_under_one_id_keep_their_own_lines(spark):
    rows = [(1, "a line of some words\nanother one"), (2, "only here to be read\nand this too"), (2, "A line of some words\nfound nowhere else"),
            (2, "A line of some words\nfound nowhere else"), (None, "a text without an id\nanother one"), (3, None), (3, "")]
    kept = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((x.doc_id or 0, x.text or "", x.n_removed) for x in kept)) == [
        (0, "a text without an id\nanother one", 0), (1, "a line of some words", 1), (2, "found nowhere else", 1), (2, "found nowhere else", 1),
        (2, "only here to be read\nand this too", 0), (3, "", 0), (3, "", 0)]


def test_token_shards_hold_the_ids_of_whole_texts(spark, documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, set()
    for doc_id, text, *_ in collection():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        want.add((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(x) for x in token_shards.token_documents(documents, path).collect()} == want
    assert token_shards.token_documents(documents.limit(0), path).count() == 0


def test_shard_chunks_can_be_read_alone(tmp_path):
    from pyarrow import fs

    ids = np.random.default_rng(1).integers(0, 50000, 3 * token_shards.CHUNK + 17).astype(np.uint32)
    with fs.LocalFileSystem().open_output_stream(str(tmp_path / "a")) as out:
        writer = token_shards.ShardWriter(out)
        writer.add(np.array([4]), np.array([True]), ids, np.array([len(ids)]))
        writer.close()
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "a")) as file:
        reader = token_shards.ShardReader(file)
        assert np.array_equal(reader.chunk(2), ids[2 * token_shards.CHUNK: 3 * token_shards.CHUNK])
        assert list(reader.documents()) == [(4, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))]


def test_archives_return_every_page(spark, tmp_path):
    long = "<p>" + "page " * 50
    pages = [(1, "http://a", long), (2, None, long), (0, "http://c d", "<b>x</b>"), (3, "u", "<b>x</b>"), (4, "u", None), (5, "u", "é\r\n\r\n" * 60), (None, "u", long)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    archives = warc.write_archives(frame, str(tmp_path / "warc"))
    rows = {x.page_id: x for x in warc.read_archives(archives, str(tmp_path / "warc")).collect()}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 1) if html == long and page_id != 1 else ("response", None)) or page_id is None
        assert row.record_type == "revisit" or bytes(row.payload) == payload


def test_damaged_archive_is_refused(tmp_path):
    import gzip
    import io

    good = warc.record({"page_id": 1, "url": "u", "html": "text", "refers_to": None})
    assert [x[1] for x in warc.read_records(io.BytesIO(good + good))] == [b"text", b"text"]
    changed = gzip.compress(gzip.decompress(good).replace(b"text\r\n\r\n", b"tent\r\n\r\n"))
    for bad in (changed, good[:-20]):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(bad)))


def test_fingerprints_of_edited_texts(documents):
    rows = {x.doc_id: x for x in spot_signatures.edited_fingerprints(documents).collect()}
    texts = [(x[0], x[1] or "") for x in collection()]
    for i, (doc_id, text) in enumerate(texts):
        last = len(text) // 4
        want = text[: len(text) - last] + texts[(i + 1) % len(texts)][1][:last]
        assert (rows[doc_id].n_chars, rows[doc_id].edited_sha256) == (len(text), hashlib.sha256(want.encode()).hexdigest())
    assert all(0 <= x.near_edited <= 1 and 0 <= x.near_next <= 1 for x in rows.values())


def test_similar_fingerprints_match_brute_force(documents):
    sets = {tuple(x.s): x.doc_id for x in documents.orderBy(F.desc("doc_id")).select("doc_id", spot_signatures.signatures(F.coalesce("text", F.lit(""))).alias("s")).collect()}
    want = {tuple(sorted((sets[a], sets[b]))) for a, b in combinations(sets, 2) if len({*a} & {*b}) >= 0.8 * len({*a} | {*b})}
    assert {(x.a, x.b) for x in spot_signatures.similar_fingerprints(documents).collect()} == want


def test_language_and_toxicity_on_held_out_rows(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    apart = language_id.held_out(3, 1)
    found = language_id.identify(docs, language_id.learn(docs.where(~apart))).where(apart)
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    apart = language_id.held_out(4, 2)
    scores = toxicity.score(docs, toxicity.learn(docs, toxicity.choose_examples(docs, labels.where(~apart))))
    means = dict(scores.join(labels, "doc_id").where(apart).groupBy("toxic").agg(F.avg("score")).collect())
    assert means[1] > 0.4 > 0.2 > means[0]


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (4, "some words", None), (5, "other words", "en")], "doc_id bigint, text string, lang string")
    found = {x.doc_id: x.lang_pred for x in language_id.identify(docs, language_id.learn(docs)).collect()}
    assert [found[i] for i in (1, 2, 3)] == ["und"] * 3 and found[5] == "en"
    assert {x.lang_pred for x in language_id.identify(docs, {}).collect()} == {"und"}


def test_language_of_texts_of_one_letter(spark):
    docs = spark.createDataFrame([(1, "b b b b", "first"), (2, "a a a a", "second"), (3, "A", None), (4, "a.", None)], "doc_id bigint, text string, lang string")
    found = {x.doc_id: (x.lang_pred, x.score > 0) for x in language_id.identify(docs, language_id.learn(docs)).collect()}
    assert found[3] == found[4] == ("second", True)


def test_mix_reaches_the_weights(spark):
    docs = spark.range(12000).selectExpr("id AS doc_id", "repeat('x', 100) AS text", "CASE WHEN id % 12 = 0 THEN 'small' WHEN id % 12 < 4 THEN NULL ELSE 'large' END AS source", "'kept' AS draw")
    weights = spark.createDataFrame([("small", 2.0), (None, 1.0), ("large", 1.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights).cache()
    counts = dict(mixed.groupBy("source").count().collect())
    assert all(abs(counts[s] - n) < 5 * n ** 0.5 for s, n in (("small", 6000), (None, 3000), ("large", 3000)))
    assert mixed.columns == [*docs.columns, "copy"] and mixed.where("draw != 'kept'").count() == 0
    copies = [x["count"] for x in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    assert abs(np.var([*copies, *[0] * (1000 - len(copies))]) - 6) < 1.5  # a Poisson variable's variance is its mean
    assert mixing.mix(docs.limit(0)).count() == 0


def test_leaks_and_paraphrases_are_found_and_clean_texts_stay(spark):
    rng = random.Random(2)
    items = [(i, " ".join(words_of(rng, 30, 2000)) + ". " + " ".join(words_of(rng, 8, 2000)) + ".") for i in range(30)] + [(99, None), (98, "")]
    docs, want = [], set()
    for i in range(120):
        words = words_of(rng, 200, 2000)
        if i % 4 == 0:
            item = items[i // 4 % 30]
            leak = item[1].split()
            if i % 8 == 0:
                leak = [x for n, x in enumerate(leak) if n % 9]
            words[60:60] = leak
            want.add((i, item[0]))
        docs.append((i, " ".join(words)))
    docs += [(200, None), (201, "")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert {(x.doc_id, x.item_id) for x in decontamination.find_leaks(frame, benchmark).collect()} == want
    kept = {x.doc_id for x in decontamination.without_leaks(frame, benchmark).collect()}
    assert kept == {x[0] for x in docs} - {x[0] for x in want}
    assert decontamination.find_leaks(frame, benchmark.limit(0)).count() == 0


def test_leaks_of_repeated_items_are_found(spark):
    rng = random.Random(4)
    texts = [" ".join(words_of(rng, 40, 2000)) + "." for _ in range(20)]
    items = list(enumerate(texts + texts[:1] * 5))
    docs = [(i, " ".join(words_of(rng, 60, 2000) + (texts[i].split() if i < 2 else []) + words_of(rng, 60, 2000))) for i in range(40)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = {(x.doc_id, x.item_id) for x in decontamination.find_leaks(frame, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert found == {(0, 0), (1, 1), *((0, i) for i in range(20, 25))}


def test_leaks_of_items_that_share_all_their_words_are_found(spark):
    rng = random.Random(6)
    words = words_of(rng, 45)
    items = [(i, " ".join(rng.sample(words, 45))) for i in range(12)]
    docs = [(i, " ".join(words_of(rng, 60) + (items[i][1].split() if i < 12 else []) + words_of(rng, 60))) for i in range(40)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = {(x.doc_id, x.item_id) for x in decontamination.find_leaks(frame, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert found == {(i, i) for i in range(12)}
