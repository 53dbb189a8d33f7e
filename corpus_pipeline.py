"""From raw documents to token shards in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.llm import decontamination, language_id, mixing, ngram_join, token_shards
from tripworks.llm.jobs import tokenizer_path
from tripworks.llm.storage import written
from tripworks.session import read_table

#: Column that tells rows apart while copies are sought.
KEY = "near_copy_row_key"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter; the others get the language they are written in, or keep theirs if none is found."""
    others = [x for x in docs.columns if x != "text"]
    rows = docs.select(F.struct(*(F.col(f"`{x}`") for x in others)).alias("doc"), "text")  # apart from the columns added here
    found = language_id.identify(rows, language_id.learn(docs))
    known = F.col("lang_pred") != language_id.UNKNOWN
    kept = found.where(known | F.col("text").rlike(r"\p{L}"))
    fresh = {"text": F.col("text"), "lang": F.when(known, F.col("lang_pred")).otherwise(F.col("doc.lang")).alias("lang")}
    return kept.select(*(fresh[x] if x in fresh else F.col(f"doc.`{x}`") for x in docs.columns))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep one row with the smallest id; documents without words stay.

    Rows are told apart by a hash of id and text, so ids may repeat or be
    NULL; a row without an id is kept only if its whole group has none.
    """
    keyed = docs.withColumn(KEY, F.xxhash64("doc_id", "text"))
    groups = ngram_join.near_copies(keyed.select(F.col(KEY).alias("doc_id"), "text")).where("n_shingles > 0")
    rows = groups.groupBy(F.col("doc_id").alias(KEY)).agg(F.min("component_id").alias("component_id"), F.count("*").alias("copies"))
    rows = written(rows.join(keyed.select(KEY, "doc_id").distinct(), KEY), "near-copies")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", KEY)
    first = rows.groupBy("component_id").agg(F.min(order).alias("x")).select(F.col(f"x.{KEY}"), F.lit(True).alias("first"))
    others = written(rows.join(first, KEY, "left").where("first IS NULL OR copies > 1").select(KEY, "first"), "other-copies")
    single = keyed.join(others, KEY, "left_anti")
    repeated = keyed.join(others.where("first"), KEY, "left_semi").dropDuplicates([KEY])
    return single.select(docs.columns).union(repeated.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin out large sources and repeat small ones; repeated documents are repeated rows."""
    own = docs.withColumnRenamed("copy", "own_copy")  # the mix numbers its copies under that name
    return mixing.mix(own).drop("copy").withColumnRenamed("own_copy", "copy").select(docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token shards and list the documents in them."""
    return token_shards.token_documents(docs, tokenizer_path())


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
