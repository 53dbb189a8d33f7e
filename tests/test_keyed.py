"""The keyed table: merges, repeated batches, frames read before a merge."""

from __future__ import annotations

import pytest

from tripworks.sinks.keyed import KeyedTable

SCHEMA = "k string, v string, n int"


@pytest.fixture
def table(spark, scratch):
    return KeyedTable(f"{scratch}/table", SCHEMA, ["k"], ["n"], merge_after=3, buckets=4).create(spark)


def content(frame):
    return sorted(map(tuple, frame.collect()))


def batch(spark, i):
    return spark.createDataFrame([(f"k{(i * j) % 7}", f"v{i}", i * 10 + j) for j in range(5)] + [("late", f"v{i}", -i)], SCHEMA)


def expected(n):
    rows = {}
    for k, v, at in ((k, v, at) for i in range(n) for k, v, at in [*((f"k{(i * j) % 7}", f"v{i}", i * 10 + j) for j in range(5)), ("late", f"v{i}", -i)]):
        if k not in rows or at > rows[k][2]:
            rows[k] = (k, v, at)
    return sorted(rows.values())


def test_reads_stay_right_over_merges_and_repeats(spark, table):
    assert content(table.read(spark)) == []
    frames = []
    for i in range(8):
        table.apply(batch(spark, i), i)
        table.apply(batch(spark, i), i)  # a restarted stream repeats its last batch
        assert content(table.read(spark)) == expected(i + 1)
        frames.append(table.read(spark))
    assert [content(x) for x in frames] == [expected(i + 1) for i in range(8)]


def test_a_read_takes_the_base_and_the_batches_after_it(spark, table):
    sizes = []
    for i in range(12):
        table.apply(batch(spark, i), i)
        sizes.append(len(table.read(spark).inputFiles()))
    assert max(sizes[6:]) <= max(sizes[:6])


def test_a_merge_shuffles_only_the_changes(spark, table, capsys):
    for i in range(3):
        table.apply(batch(spark, i), i)
    table.apply(batch(spark, 3), 3)
    table.read(spark).explain()
    plan = capsys.readouterr().out
    base = plan[plan.index("keyed_") - 400: plan.index("keyed_")]
    assert "Exchange" not in base


def test_a_failed_merge_changes_nothing(spark, table, monkeypatch):
    def fail(*_):
        raise OSError("no space left")

    table.apply(batch(spark, 0), 0)
    with monkeypatch.context() as m:
        m.setattr("tripworks.sinks.keyed.switch_pointer", fail)
        with pytest.raises(OSError):
            table.merge(spark, 0)
    assert content(table.read(spark)) == expected(1)
