"""Column statistics against brute force on rows the tests build."""

import math
import random

from tripworks.operators.stats import (
    approx_distinct,
    approx_medians,
    fill_with_upper_median,
    group_order_statistics,
    upper_medians,
)


def brute_upper_median(values):
    kept = sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))
    return (len(kept), float(kept[len(kept) // 2]) if kept else None)


def test_upper_median_examples(spark):
    # 1, 2, 3, 4 and a gap give 3; NaN counts as missing; an all-NULL column stays NULL
    rows = [(1.0, 5, None), (2.0, 5, None), (3.0, 1, None), (4.0, None, None), (None, 5, None),
            (float("nan"), 1, None)]
    df = spark.createDataFrame(rows, "a double, b bigint, c double")
    got = {r.column_name: (r.non_missing, r.upper_median) for r in upper_medians(df, ["a", "b", "c"]).collect()}
    assert got == {"a": (4, 3.0), "b": (5, 5.0), "c": (0, None)}


def test_upper_median_many_buckets_matches_brute_force(spark):
    rnd = random.Random(3)
    cols = {
        "skewed": [7.0 if rnd.random() < 0.4 else rnd.choice([None, rnd.uniform(-5, 50)]) for _ in range(3000)],
        "ints": [rnd.choice([None, rnd.randint(0, 9)]) for _ in range(3000)],
        "repeats": [float(rnd.randint(0, 3)) for _ in range(3000)],
    }
    rows = list(zip(cols["skewed"], cols["ints"], cols["repeats"]))
    df = spark.createDataFrame(rows, "skewed double, ints bigint, repeats double").repartition(7)
    got = {r.column_name: (r.non_missing, r.upper_median)
           for r in upper_medians(df, list(cols), buckets=16).collect()}
    assert got == {name: brute_upper_median(vals) for name, vals in cols.items()}


def test_fill_keeps_values_and_types(spark):
    rows = [(1.0, 1), (None, None), (float("nan"), 3), (4.0, 3)]
    df = spark.createDataFrame(rows, "x double, y bigint")
    out = fill_with_upper_median(df, ["x", "y"])
    assert out.dtypes == [("x", "double"), ("y", "bigint")]
    assert [tuple(r) for r in out.collect()] == [(1.0, 1), (4.0, 3), (4.0, 3), (4.0, 3)]


def test_approx_median_rank_is_close(spark, sf_mid):
    from tripworks.plans.cleaning import TRIP_MEDIAN_COLUMNS
    from tripworks.session import read_table
    yellow = read_table(spark, sf_mid, "yellow_trips")
    result = approx_medians(yellow, TRIP_MEDIAN_COLUMNS).collect()
    pdf = yellow.select(*TRIP_MEDIAN_COLUMNS).toPandas()
    for r in result:
        values = sorted(v for v in pdf[r.column_name] if v == v and v is not None)
        assert r.non_null == pdf[r.column_name].notna().sum()
        assert r.approx_median in values
        lo = values.index(r.approx_median)
        hi = len(values) - 1 - values[::-1].index(r.approx_median)
        target = len(values) // 2
        slack = 0.01 * len(values)
        assert lo - slack <= target <= hi + slack


def test_approx_distinct_exact_when_small(spark, sf_small):
    from tripworks.session import read_table
    fhv = read_table(spark, sf_small, "fhv_trips")
    exact = fhv.select("dispatching_base_num").where("dispatching_base_num is not null").distinct().count()
    assert approx_distinct(fhv, "dispatching_base_num").first()[0] == exact


def test_approx_median_is_the_upper_of_two_middle_values(spark):
    df = spark.createDataFrame([(x,) for x in (1.0, 2.0, 3.0, 4.0, None)], "a double")
    assert [tuple(x) for x in approx_medians(df, ["a"]).collect()] == [("a", 4, 3.0)]


def test_approx_distinct_counts_the_empty_string(spark):
    df = spark.createDataFrame([(x,) for x in ["", None, *map(str, range(98))] * 3], "a string")
    assert approx_distinct(df, "a").first()[0] == 99


def test_order_statistics_of_groups_with_one_busy_group(spark):
    rnd = random.Random(5)
    rows = [("busy", rnd.choice([rnd.randint(0, 10**6), 7])) for _ in range(6000)]
    rows += [(rnd.choice(["a", "b", None]), rnd.choice([None, rnd.randint(0, 30)])) for _ in range(500)] + [("one", 3), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(5)
    ranks = {"low": (0, 1), "median": (1, 2), "p90": (9, 10)}
    got = {tuple(x) for x in group_order_statistics(df, ["k"], "v", ranks).collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert got == {(k, len(v), *(sorted(v)[len(v) * a // b] for a, b in ranks.values())) for k, v in groups.items()}


def test_busy_group_is_shared_by_tasks(spark):
    df = spark.range(20000).selectExpr("'busy' AS k", "id AS v")
    placed = group_order_statistics(df, ["k"], "v", {"median": (1, 2)})
    assert placed.first()["median"] == 10000
    assert "hashpartitioning(k#" in (plan := placed._jdf.queryExecution().executedPlan().toString()) and "__part" in plan
