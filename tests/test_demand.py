"""The demand forecast and busy spells."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tripworks.plans import demand
from tripworks.session import read_table
from tripworks.streaming.spells import busy_spells, keep_longest_spells, longest_spells_table


def test_forecast_beats_last_week(spark, sf_mid):
    rows = demand.forecast_zone_demand_job(spark, sf_mid).collect()
    assert len(rows) == 265 * 92 and all(x.forecast >= 0 for x in rows)
    error = lambda name: sum((x[name] - x.trips) ** 2 for x in rows) ** 0.5
    assert error("forecast") <= 0.8 * error("trips_week_before")
    counted = duck(sf_mid).execute("""SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE), count(*) FROM yellow_trips
        WHERE PULocationID > 0 AND tpep_pickup_datetime >= '2021-09-24' AND tpep_pickup_datetime < '2022-01-01' GROUP BY ALL""").fetchall()
    trips = {(zone, day): n for zone, day, n in counted}
    week = dt.timedelta(days=7)
    assert all((x.trips, x.trips_week_before) == (trips.get((x.zone, x.day), 0), trips.get((x.zone, x.day - week), 0)) for x in rows)


def test_forecast_does_not_look_at_later_trips(spark, sf_small):
    yellow, zones = read_table(spark, sf_small, "yellow_trips"), read_table(spark, sf_small, "taxi_zones")
    day = dt.date(2021, 11, 15)
    early = yellow.where(F.to_date("tpep_pickup_datetime") <= F.lit(day - dt.timedelta(days=7)))
    found = [sorted((x.zone, x.forecast) for x in demand.forecast_demand(y, zones).where(F.col("day") == F.lit(day)).collect()) for y in (yellow, early)]
    assert found[0] == found[1] and sum(x for _, x in found[0]) > 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_longest_spells_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(demand.longest_busy_spells_job(spark, data), duck(data), demand.LONGEST_BUSY_SPELLS_SQL)


def test_a_late_trip_joins_two_spells(spark, scratch):
    # made-up trips of one zone, minutes after midnight; the one at 30 comes last, in a run of its own
    table = longest_spells_table(f"{scratch}/table").create(spark)
    for name, minutes in (("a", [0, 60, 60, 91]), ("b", [30])):
        rows = [(4, dt.datetime(2021, 1, 1) + dt.timedelta(minutes=x)) for x in minutes]
        spark.createDataFrame(rows, "PULocationID int, tpep_pickup_datetime timestamp_ntz").coalesce(1).write.parquet(f"{scratch}/in/{name}")
        trips = spark.readStream.schema("PULocationID int, tpep_pickup_datetime timestamp_ntz").option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        keep_longest_spells(trips, table, f"{scratch}/ckpt").awaitTermination()
        got = table.read(spark).first()
        assert (got.spell_start.minute, got.spell_end.hour, got.trips) == ((0, 1, 2) if name == "a" else (0, 1, 4))
    assert busy_spells(spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/in")).count() == 2
