"""The operators over whole tables of a data folder: thin functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.llm import (
    decontamination,
    language_id,
    lexical_search,
    line_dedup,
    mixing,
    ngram_join,
    secrets,
    spot_signatures,
    substring_dedup,
    token_shards,
    toxicity,
    warc,
)
from tripworks.session import read_table


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels by the checksum of ``doc_id``."""
    documents = read_table(spark, data_dir, "documents")
    apart = language_id.held_out(4, 2)
    known = read_table(spark, data_dir, "labels").where(~apart)
    examples = toxicity.learn(documents, toxicity.choose_examples(documents, known))
    return toxicity.score(documents, examples).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of fifty words that an earlier one has."""
    kept = substring_dedup.without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-signature fingerprints of every document and of an edited version."""
    return spot_signatures.edited_fingerprints(read_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as found in WARC archives written and read back."""
    return warc.archived_pages(read_table(spark, data_dir, "pages"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line resembles."""
    return line_dedup.without_repeated_lines(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them by the checksum of ``doc_id``."""
    documents = read_table(spark, data_dir, "documents")
    apart = language_id.held_out(3, 1)
    prototypes = language_id.learn(documents.where(~apart))
    found = language_id.identify(documents.select("doc_id", "text"), prototypes)
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their five-word shingles."""
    return ngram_join.near_copies(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection with small sources repeated and large ones thinned out, shuffled."""
    return mixing.mix(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in token shards written and read back."""
    return token_shards.token_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty best documents for each benchmark item."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets; the three general kinds are also counted and digested by themselves."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    general = ["assign", "access", "hex"]
    of = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint")
    spans = secrets.listed(F.filter("secrets", lambda x: x["kind"].isin(general)))
    return found.select("doc_id", *(of(kind).alias(f"n_{kind}") for kind in general),
                        F.sha2(F.encode(spans, "UTF-8"), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"))
