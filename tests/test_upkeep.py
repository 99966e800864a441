"""Filled lookup gaps, erased users and forecasts on small made-up rows and the smallest data set."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlytics.operators.duplicates import dedupe_plays
from playlytics.operators.forecast import AHEAD_DAYS, LEVEL_DAYS, station_days, station_demand_forecast
from playlytics.operators.gap_fill import GAP_KINDS, fills_as_load, lookup_gap_fills
from playlytics.operators.lookups import lookup_current
from playlytics.plans.erasure import erase_users
from playlytics.plans.inputs import enriched_corrected, plays
from playlytics.plans.workspace import stored
from playlytics.sources.tables import read_table
from tests.oracle import DATA_SETS

STATIONS = "station_id string, geo_cd string, load_id long, line_no long"
SONGS = "song_id string, artist_id string, load_id long, line_no long"


def _cells(rows):
    return sorted(map(tuple, rows.collect()))


def test_only_a_majority_fills_a_gap(spark):
    given = [("S1", "A1", "ST1", "EU")] * 3 + [("S1", "A2", "ST1", "NA"), ("S1", "", "ST1", ""), ("S1", "Invalid", "ST1", "NA")]
    given += [("S2", "A1", "ST2", "EU"), ("S2", "A2", "ST2", "EU"), ("S3 x", "A1", "", "EU"), ("S4", "", "ST3", "Invalid")]
    table = spark.createDataFrame(given, "song_id string, artist_id string, station_id string, geo_cd string")
    stations = spark.createDataFrame([("ST1", "AS", 1, 1), ("ST1 old", "", 1, 2), ("ST2", "AS", 1, 3)], STATIONS)
    songs = spark.createDataFrame([("S1", "Invalid", 1, 1)], SONGS)
    # ST1 has three votes of five; S2 is a draw; ST2 has a value; S4 and ST3 have no votes.
    assert _cells(lookup_gap_fills(table, stations, songs)) == [("song", "S1", "A1", 4, 3, 1, "S1"), ("station", "ST1", "EU", 5, 3, 1, "ST1 old")]
    assert lookup_gap_fills(table.limit(0), stations, songs).collect() == []


@pytest.mark.parametrize("data_set", sorted(DATA_SETS))
def test_filled_lookups_keep_the_rest_and_need_no_second_fill(spark, data_set):
    base = DATA_SETS[data_set]
    loads = {name: read_table(spark, base, name) for name in ("station_geo", "song_artist", "user_artists")}
    once = stored(dedupe_plays(plays(spark, base)), "test_plays")
    fills = stored(lookup_gap_fills(once, loads["station_geo"], loads["song_artist"]), "test_fills")
    before = {tuple(r)[:2]: r[2] for r in lookup_current(**loads).collect()}
    for kind, (_, _, lookup) in GAP_KINDS.items():
        loads[lookup] = loads[lookup].unionByName(fills_as_load(fills, kind, 1000))
    filled = {(GAP_KINDS[r.kind][2], r.id): r.value for r in fills.collect()}
    assert filled and {tuple(r)[:2]: r[2] for r in lookup_current(**loads).collect()} == before | filled
    assert lookup_gap_fills(once, loads["station_geo"], loads["song_artist"]).collect() == []


def test_erased_users_are_gone_however_spelled(spark, scratch_dir):
    # Made-up users and raw lines.
    users = [("U1", 1), (" u1\t", 2), ("u1 old", 3), ("U1x", 4), ("", 5), (None, 6), ("U1", 1), ("U2", 7)]
    stores = {
        "subscriptions": spark.createDataFrame(users, "user_id string, user_key long"),
        "mobile_lines": spark.createDataFrame([("u1,S1,A1",), ("U1",), ("\tU1 \r",), ("S1,U1",), ("",), (",U1",)], "line string"),
    }
    requests = spark.createDataFrame([("u1 ",), ("U1",), (" ",), (None,), ("U3",)], "user_id string")
    assert _cells(erase_users(stores, requests, f"{scratch_dir}/first")) == [
        ("mobile_lines", "U1", 3), ("mobile_lines", "U3", 0), ("subscriptions", "U1", 4), ("subscriptions", "U3", 0),
    ]
    left = {name: spark.read.parquet(f"{scratch_dir}/first/{name}") for name in stores}
    assert sorted(r.user_key for r in left["subscriptions"].collect()) == [4, 5, 6, 7]
    assert _cells(left["mobile_lines"]) == [("",), (",U1",), ("S1,U1",)]
    assert {r.n_erased for r in erase_users(left, requests, f"{scratch_dir}/second").collect()} == {0}


def test_forecast_is_near_what_was_played(spark):
    days = stored(station_days(enriched_corrected(spark, DATA_SETS["odd"])), "test_days")
    got = station_demand_forecast(days).collect()
    played = {(r.station_id, r.day): r.n_plays for r in days.collect()}
    last, stations = max(day for _, day in played), {station for station, _ in played}
    span = [last + dt.timedelta(n) for n in range(1 - AHEAD_DAYS, AHEAD_DAYS + 1)]
    assert sorted((r.station_id, r.day) for r in got) == sorted((s, d) for s in stations for d in span)
    assert all(r.n_plays == (played.get((r.station_id, r.day), 0) if r.day <= last else None) and r.forecast >= 0 for r in got)
    earlier = [last - dt.timedelta(AHEAD_DAYS + n) for n in range(LEVEL_DAYS)]
    mean = {s: sum(played.get((s, d), 0) for d in earlier) / LEVEL_DAYS for s in stations}
    tested = [r for r in got if r.day <= last]
    assert sum((r.forecast - r.n_plays) ** 2 for r in tested) <= 1.1 * sum((mean[r.station_id] - r.n_plays) ** 2 for r in tested)


def test_forecast_follows_the_week_and_never_looks_ahead(spark):
    first = dt.date(2026, 3, 2)  # a Monday
    rows = [("a", first + dt.timedelta(n), 9000 if n % 7 == 5 else 1000) for n in range(70)]
    table = spark.createDataFrame(rows, "station_id string, day date, n_plays long")
    got = {r.day: r.forecast for r in station_demand_forecast(table).collect()}
    assert all(value == pytest.approx(9000 if day.weekday() == 5 else 1000, rel=0.1) for day, value in got.items())
    changed = table.withColumn("n_plays", F.when(F.col("day") > F.lit(first + dt.timedelta(55)), 5).otherwise(F.col("n_plays")))
    again = {r.day: r.forecast for r in station_demand_forecast(changed).collect()}
    assert all(again[day] == got[day] for day in got if day <= first + dt.timedelta(69))
    assert station_demand_forecast(table.limit(0)).collect() == []
