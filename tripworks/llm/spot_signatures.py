"""Document fingerprints from spot signatures, in SQL expressions only.

Common words ("anchors") are spread evenly over running text but not over
menus and link lists.  Each anchor and the next two content words make a
signature; a document's fingerprint is the set of their hashes.  Fingerprints
are compared by Jaccard similarity.  Sets whose sizes differ too much cannot
be similar, so a search deals them out by size and compares neighbours only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripworks.llm.storage import written

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "the of and to in is that for it with as on by this are was "
    "der die das und den von mit ist im sich auf ein eine "
    "le la les des et du un une que qui dans pour "
    "el los las del y por con para al"
).split()
#: Documents whose ids share the quotient by this are put in order together.
RANGE = 1024
SIMILAR = 0.8
MARK = "\x01"
CHAIN = r"\p{L}+[^\p{L}]+\p{L}+"


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column, anchors: list[str] = ANCHORS) -> Column:
    """The distinct hashes of anchor chains in ``text``, sorted.

    A text without any chain after an anchor takes every pair of neighbouring
    words instead, and one without two words its whole self.
    """
    lowered = F.lower(text)
    marked = F.regexp_replace(F.concat(F.lit(" "), lowered), rf"[^\p{{L}}](?:{'|'.join(anchors)})(?!\p{{L}})", MARK)
    chains = F.regexp_extract_all(marked, F.lit(rf"{MARK}(?=[^\p{{L}}]*({CHAIN}))"), 1)
    pairs = F.regexp_extract_all(lowered, F.lit(rf"(?<!\p{{L}})(?=({CHAIN}))"), 1)
    found = once(chains, lambda x: F.when(F.size(x) > 0, x).otherwise(pairs))
    hashed = F.transform(found, lambda x: F.hash(F.regexp_replace(x, r"[^\p{L}]+", " ")))
    hashed = F.array_sort(F.array_distinct(hashed))
    return once(hashed, lambda x: F.when(F.size(x) > 0, x).otherwise(F.array(F.hash(text))))


def fingerprint(signature: Column) -> Column:
    """The set as text: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity; 0 without comparison where the sizes alone keep it under ``least``."""
    value = once(F.size(F.array_intersect(a, b)), lambda same: same / (F.size(a) + F.size(b) - same))
    return F.when(F.least(F.size(a), F.size(b)) < least * F.greatest(F.size(a), F.size(b)), 0.0).otherwise(value) if least else value


def similar_fingerprints(documents: DataFrame, least: float = SIMILAR) -> DataFrame:
    """Pairs ``(a, b, likeness)`` of different fingerprints that are similar, given ``documents(doc_id, text)``.

    A fingerprint goes by the smallest ``doc_id`` that has it, so equal texts
    count once.  Sets meet if they are of one size class or the next, and
    share one of the signatures that a similar pair must have in common.
    """
    sets = documents.select("doc_id", signatures(F.coalesce("text", F.lit(""))).alias("s")).groupBy("s").agg(F.min("doc_id").alias("doc_id"))
    sets = written(sets.withColumn("class", F.floor(F.log(F.size("s").cast("double")) / F.log(F.lit(1 / least)))), "fingerprints")
    prefix = F.explode(F.slice("s", 1, F.size("s") - F.ceil(F.size("s") * least).cast("int") + 1))
    left = sets.select(F.col("doc_id").alias("a"), F.size("s").alias("n"), F.explode(F.array(F.col("class"), F.col("class") + 1)).alias("class"), "s")
    left = left.select("a", "n", "class", prefix.alias("key"))
    right = sets.select(F.col("doc_id").alias("b"), F.size("s").alias("m"), "class", prefix.alias("key"))
    meet = left.join(right, ["class", "key"]).where(
        (F.col("m") * least <= F.col("n")) & ((F.col("n") < F.col("m")) | ((F.col("n") == F.col("m")) & (F.col("a") < F.col("b")))))
    pairs = meet.select("a", "b").distinct()
    texts = sets.select("doc_id", "s")
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("s").alias("x")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("s").alias("y")), "b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), likeness(F.col("x"), F.col("y"), least).alias("likeness"))
        .where(F.col("likeness") >= least)
    )


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id, text, s`` (signatures) and the next document's ``next_text, next_s`` in ascending order of ``doc_id``.

    The first document follows the last.  Rows are sorted within ranges of
    RANGE ids; the first document of each range is also handed to the range
    before.  Repeated ids are ordered by text; rows without an id follow each
    other, the last of them with an empty text next.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    part = F.floor(F.col("doc_id") / RANGE).alias("part")
    firsts = rows.select("doc_id", part).where("doc_id IS NOT NULL").groupBy("part").agg(F.min("doc_id").alias("first"))
    ordered = Window.orderBy("part")  # one row for each range
    every = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = written(firsts.select("part", F.coalesce(F.lead("first").over(ordered), F.min("first").over(every)).alias("first")), "range-heads")
    texts = rows.join(heads.withColumnRenamed("first", "doc_id"), "doc_id").groupBy("part").agg(F.min("text").alias("head_text"))
    texts = texts.withColumn("head_s", signatures(F.col("head_text")))
    follow = Window.partitionBy("part").orderBy("doc_id", "text")
    none = F.array().cast("array<int>")
    return (
        rows.select("doc_id", "text", part, signatures(F.col("text")).alias("s"))
        .withColumns({"next_text": F.lead("text").over(follow), "next_s": F.lead("s").over(follow)})
        .join(texts, "part", "left")
        .select("doc_id", "text", "s", F.coalesce("next_text", "head_text", F.lit("")).alias("next_text"),
                F.coalesce("next_s", "head_s", none).alias("next_s"))
    )


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """How well fingerprints keep up with an edit, and tell neighbours apart.

    Each document's last quarter is replaced by the start of the next one.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited`` and ``near_next``.  NULL texts count as
    empty.
    """
    last = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - last), F.substring(F.col("next_text"), F.lit(1), last))
    rows = with_next(documents).select("doc_id", "text", "s", "next_s", edited.alias("edited"))
    rows = rows.withColumn("t", signatures(F.col("edited")))
    return rows.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprint(F.col("s")).alias("fingerprint"), fingerprint(F.col("t")).alias("edited_fingerprint"),
        likeness(F.col("s"), F.col("t")).alias("near_edited"), likeness(F.col("s"), F.col("next_s")).alias("near_next"))
