"""One-row-per-key against a sort in plain Python, on rows the test builds."""

import random

from tripworks.operators.dedup import first_per_key


def brute_force(rows):
    def sort_key(r):
        # other columns ascending, NULLs last
        return tuple((v is None, v if v is not None else 0) for v in r[2:])
    best = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in best or sort_key(r) < sort_key(best[k]):
            best[k] = r
    return sorted(best.values(), key=repr)


def test_first_per_key_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(2000):
        vendor = rnd.choice([None, 1, 2, 2, 2])
        minute = rnd.choice([None, 0, 1]) if rnd.random() < 0.5 else rnd.randint(0, 400)
        a = rnd.choice([None, rnd.randint(0, 3)])
        b = rnd.choice([None, round(rnd.uniform(0, 5), 1)])
        rows.append((vendor, minute, a, b))
    rows += rows[:300]  # exact repeats
    rows += [(2, 0, 1, 1.0)] * 700  # one hot key
    df = spark.createDataFrame(rows, "v int, m int, a int, b double").repartition(5)
    got = sorted((tuple(r) for r in first_per_key(df, ["v", "m"]).collect()), key=repr)
    assert got == brute_force(rows)


def test_unique_keys_pass_through(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(100)], "k int, x int")
    assert first_per_key(df, ["k"]).count() == 100
