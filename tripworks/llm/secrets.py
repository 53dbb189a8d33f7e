"""Secrets in texts, found by a trigram index and verified by the rules' patterns, in SQL expressions only.

Most texts hold no secret, and most patterns contain letters that a match
cannot lack: a private key starts with ``PRIVATE KEY``.  From each pattern
comes a Boolean query over trigrams.  The index tells for each trigram in
which texts it occurs; intersecting its lists leaves candidates, and only they
meet the pattern.  A pattern without mandatory letters, like a run of
hexadecimal digits, scans every text.

The lists are bitmaps over ``slots`` places, in which a text's place comes from
a hash of its id.  Two texts in one place cost an extra verification and never
change a result.  So the candidates' bitmap has a fixed size and can be
broadcast: texts are never shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.llm.storage import written

#: Places of a row of a bitmap, and the most rows that a bitmap has by default (8 MB for each rule to broadcast).
ROW = 1 << 15
ROWS = 1 << 11
#: Alternatives of a pattern's mandatory letters that are followed up; beyond them the letters before count.
ALTERNATIVES = 64
#: Numbers summed one by one before sums are carried on in steps.
RUN = 128


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has ``least`` signs or more.

    ``pattern`` is written in what Java's and Python's patterns have in common.
    Matches are leftmost and do not overlap.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_password", r"://[A-Za-z0-9._-]+:[^\x00-\x20/@]+@"),
)


# ------------------------------------------------- trigrams of a pattern

def _words(tokens) -> list[list[set[str]]]:
    """The letters that every match has: sets of alternatives that stand without a gap, for each stretch of the pattern."""
    stretches, here = [], {""}

    def close():
        nonlocal here
        stretches.append(here)
        here = {""}

    def extend(options: set[str]):
        nonlocal here
        if len(here) * len(options) > ALTERNATIVES:
            close()
        here = {a + b for a, b in product(here, options)}

    for kind, value in tokens:
        options = _options(kind, value)
        if options is not None:
            extend(options)
            continue
        close()
        inner = value[-1] if str(kind) in ("SUBPATTERN", "MAX_REPEAT") else None
        if inner is not None and (str(kind) == "SUBPATTERN" or value[0] > 0):
            stretches.extend(_words(inner))
            close()
    close()
    return stretches


def _options(kind, value) -> set[str] | None:
    """All texts that a part of a pattern can match, if they are few."""
    name = str(kind)
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN":
        singles = [chr(x).lower() for part, x in value if str(part) == "LITERAL"]
        return set(singles) if len(singles) == len(value) <= 8 else None
    if name == "SUBPATTERN":
        return _sequence(value[-1])
    if name == "BRANCH":
        each = [_sequence(x) for x in value[1]]
        return None if None in each else set().union(*each)
    if name == "MAX_REPEAT" and value[1] == 1:
        inner = _sequence(value[2])
        return inner and (inner | {""} if value[0] == 0 else inner)
    return None


def _sequence(tokens) -> set[str] | None:
    out = {""}
    for kind, value in tokens:
        options = _options(kind, value)
        if options is None or len(out) * len(options) > ALTERNATIVES:
            return None
        out = {a + b for a, b in product(out, options)}
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What the lower-case trigrams of a match must satisfy: all clauses, in each any alternative, in that every trigram.

    An empty list means that a match may lack every trigram.
    """
    clauses = []
    for options in _words(re._parser.parse(pattern)):
        sets = {frozenset(x[i: i + 3] for i in range(len(x) - 2)) for x in options}
        least = sorted((x for x in sets if not any(y < x for y in sets)), key=sorted)
        if frozenset() not in sets and least not in clauses:
            clauses.append(least)
    return clauses


# ------------------------------------------------- the index

def _slot(slots: int) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(slots))


def trigram_index(documents: DataFrame, trigrams: list[str], slots: int) -> DataFrame:
    """``trigram, part, bits``: for each trigram, in which places texts hold it, in lower case.

    Only the given trigrams are indexed.  Bitmaps are put together before they
    are shuffled, so a frequent trigram costs no more than ``slots`` bits a task.
    """
    lower = documents.select(_slot(slots).alias("slot"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    held = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(x)), x) for x in trigrams)))
    rows = lower.select("slot", F.explode(held).alias("trigram"))
    return rows.groupBy("trigram", F.floor(F.col("slot") / ROW).cast("int").alias("part")).agg(
        F.bitmap_construct_agg(F.pmod("slot", F.lit(ROW))).alias("bits"))


def candidates(index: DataFrame, queries: dict[str, list]) -> DataFrame:
    """``kind, part, bits``: the places whose texts satisfy each trigram query."""
    needs = [(kind, c, a, len(x), t) for kind, clauses in queries.items() for c, clause in enumerate(clauses) for a, x in enumerate(clause) for t in sorted(x)]
    asked = index.sparkSession.createDataFrame(needs, "kind string, clause int, choice int, size int, trigram string")
    every = (index.join(F.broadcast(asked), "trigram").groupBy("kind", "clause", "choice", "size", "part")
             .agg(F.count("*").alias("n"), F.bitmap_and_agg("bits").alias("bits")).where("n = size"))
    any_of = every.groupBy("kind", "clause", "part").agg(F.bitmap_or_agg("bits").alias("bits"))
    clauses = F.create_map(*(F.lit(x) for kind, found in queries.items() for x in (kind, len(found))))
    return (any_of.groupBy("kind", "part").agg(F.count("*").alias("n"), F.bitmap_and_agg("bits").alias("bits"))
            .where(F.col("n") == clauses[F.col("kind")]).select("kind", "part", "bits"))


# ------------------------------------------------- verification

def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _before(numbers: Column) -> Column:
    """For each number of an array the sum of those before it."""
    total = lambda a: F.aggregate(a, F.lit(0), lambda s, v: s + v)
    upto = lambda a: F.transform(a, lambda _, i: total(F.slice(a, F.lit(1), i)))
    runs = once(numbers, lambda x: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(x) - 1) / RUN).cast("int")), lambda i: F.slice(x, i * RUN + 1, F.lit(RUN))))
    sums = once(runs, lambda r: F.zip_with(r, once(F.transform(r, total), upto), lambda run, base: F.transform(upto(run), lambda x: x + base)))
    return F.flatten(sums)


SPANS = "array<struct<start:int,place:int,end:int,kind:string,size:int>>"


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Every match of a rule, in code points: a text is cut at the matches, and the lengths of all pieces before one give its start."""
    pattern = F.lit(rule.pattern)
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda x: F.length(x))
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda x: F.length(x)) if rule.group else matches
    gaps = F.transform(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches)), lambda x: F.length(x))
    pieces = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), sizes.alias("size"))
    starts = once(pieces, lambda p: F.zip_with(p, _before(F.transform(p, lambda x: x["gap"] + x["match"])), lambda x, before: F.struct(
        (before + x["gap"]).alias("start"), F.lit(place).alias("place"), (before + x["gap"] + x["match"]).alias("end"),
        F.lit(rule.kind).alias("kind"), x["size"].alias("size"))))
    return F.when(F.regexp_like(text, pattern), F.filter(starts, lambda x: x["size"] >= rule.least)).otherwise(F.array().cast(SPANS))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, slots: int | None = None) -> DataFrame:
    """All columns of ``documents(doc_id, text)`` and ``secrets``: an array of ``start, place, end, kind, size``.

    ``start`` and ``end`` count code points from 0, ``end`` exclusive; ``place``
    is the rule's place among the rules and ``size`` the length of the secret
    itself.  Spans are in the order of start, then place; those of different
    rules may overlap.  NULL and empty texts have none.  Ids may repeat or be
    NULL.  A column of the documents named ``secrets`` is replaced.

    ``slots`` is the size of the index's bitmaps; unless given, it is eight
    times the number of documents, up to ``ROW * ROWS``.
    """
    if slots is None:
        slots = ROW * min(ROWS, 1 + 8 * documents.count() // ROW)
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    queries = {kind: query for kind, query in queries.items() if query}
    trigrams = sorted({t for query in queries.values() for clause in query for x in clause for t in x})
    text, kept = F.coalesce("text", F.lit("")), [F.col(f"`{x}`") for x in documents.columns if x != "secrets"]
    rows = documents.select(F.struct(*kept).alias("row"), text.alias("text"), _slot(slots).alias("slot"))
    if queries:
        index = written(trigram_index(documents, trigrams, slots), "trigrams")
        bits = written(candidates(index, queries).groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("kind", "bits"))).alias("bits")), "candidates")
        rows = rows.withColumn("part", F.floor(F.col("slot") / ROW).cast("int")).join(F.broadcast(bits), "part", "left")
    place = F.pmod("slot", F.lit(ROW)).cast("int")

    def spans(order: int, rule: Rule) -> Column:
        found = _spans(F.col("text"), rule, order)
        if rule.kind not in queries:
            return found
        byte = F.conv(F.hex(F.substring(F.col("bits")[rule.kind], F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        asked = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
        return F.when(asked, found).otherwise(F.array().cast(SPANS))

    return rows.select("row.*", F.array_sort(F.concat(*(spans(i, r) for i, r in enumerate(rules)))).alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
