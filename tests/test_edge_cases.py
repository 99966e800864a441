"""Hand-derived answers for edge-case plays and lookups (faithful profile)."""

from __future__ import annotations

import pytest

from playlytics.operators import reports
from playlytics.operators.enrich import enrich_plays
from playlytics.operators.lookups import CurrentLookups
from playlytics.profile import FAITHFUL
from playlytics.sources.feeds import conform_plays

WEB_SCHEMA = (
    "file_name string, record_no int, arrived_at timestamp, user_id string, song_id string, artist_id string, "
    "event_time string, start_time string, end_time string, geo_cd string, station_id string, "
    "song_end_type string, likes string, dislikes string"
)
MOBILE_SCHEMA = "file_name string, line_no int, arrived_at timestamp, line string"

# Mobile lines with (resolved geo, resolved artist, follower, subscribed, valid); None = dropped.
CASES = [
    ("U1,S1,A1,1,100,130,X,ST1,0,1,0", ("X", "A1", True, True, True)),
    ("U1,S1,A1,1,200,210,,ST1,1,1,0", ("Z", "A1", True, True, True)),
    ("U1,S2,,1,201,221,,ST3,0,,0", ("W", "A2", True, False, True)),
    ("U2,S1,A1,1,50,50,Y,ST1,2,1,1", ("Y", "A1", False, True, True)),
    ("U3,S2,A2,1,10,50,Y,ST2,3,0,1", ("Y", "A2", False, False, True)),
    ("U4,S9,A9,1,10,15,Y,,1,1,0", ("Y", "A9", False, False, True)),
    (",S1,A1,1,10,20,X,ST1,0,1,0", ("X", "A1", False, False, False)),
    ("U1,,A1,1,10,20,X,ST1,0,1,0", ("X", "A1", True, False, False)),
    ("U1,S9,,1,10,20,X,ST1,0,1,0", ("X", "Invalid", False, False, False)),
    ("U1,S1,A1,1,10,20,,ST9,0,1,0", ("Invalid", "A1", True, False, False)),
    ("U1,S1,A1,,10,20,X,ST1,0,1,0", ("X", "A1", True, False, False)),
    ("U3,S1,A1,1,,20,X,ST1,0,1,0", ("X", "A1", False, False, False)),
    ("U1,S1,A1,1,10,,X,ST1,0,1,0", ("X", "A1", True, False, False)),
    ("U1,S1,Invalid,1,10,20,X,ST1,0,1,0", ("X", "Invalid", False, False, False)),
    (",,,1,10,20,X,ST1,0,1,0", ("X", "Invalid", False, False, False)),
    ("U1,S1,A1,1,10,20,X,ST1,0,1,", None),
    ("U1,S1,A1,1,10,20,X,ST1,0,1,0,extra", None),
    ("U3,S2,A2,1,10,50,Y,ST2,3,0,1,,", ("Y", "A2", False, False, True)),
]


def _lookups(spark):
    station = spark.createDataFrame(
        [("ST1", "X", 1, 1), ("ST2", "Y", 1, 2), ("ST1", "Z", 1, 3), ("ST3 old", "W", 1, 4)],
        "station_id string, geo_cd string, load_id bigint, line_no bigint",
    )
    song = spark.createDataFrame(
        [("S1", "A1", 1, 1), ("S2", "A2", 1, 2)], "song_id string, artist_id string, load_id bigint, line_no bigint"
    )
    follows = spark.createDataFrame(
        [("U1", "A1&A2", 1, 1), ("U2", "A10", 1, 2)], "user_id string, artist_ids string, load_id bigint, line_no bigint"
    )
    subs = spark.createDataFrame(
        [("U1", 100, 200, 1, 1), ("U2", None, 150, 1, 2), ("U3", 0, 0, 1, 3)],
        "user_id string, sub_start bigint, sub_end bigint, load_id bigint, line_no bigint",
    )
    return CurrentLookups.from_loads(station, song, follows, subs)


@pytest.fixture()
def enriched(spark):
    web = spark.createDataFrame([], WEB_SCHEMA)
    mobile = spark.createDataFrame(
        [("m.txt", i + 1, None, line) for i, (line, _) in enumerate(CASES)], MOBILE_SCHEMA
    )
    return enrich_plays(conform_plays(web, mobile, FAITHFUL), _lookups(spark), FAITHFUL)


def test_flags_per_line(enriched):
    got = {
        r.row_no: (r.resolved_geo_cd, r.resolved_artist_id, r.is_follower, r.is_subscribed, r.is_valid)
        for r in enriched.collect()
    }
    want = {i + 1: expected for i, (_, expected) in enumerate(CASES) if expected is not None}
    assert got == want


def test_reports(enriched):
    def rows(df):
        return [tuple(r) for r in df.collect()]

    assert rows(reports.top_stations(enriched)) == [("ST1", 2), ("", 1)]
    assert rows(reports.duration_by_user_type(enriched)) == [("Unsubscribed", 105), ("Subscribed", 40)]
    assert rows(reports.top_connected_artists(enriched)) == [("", 1), ("A1", 1)]
    assert rows(reports.top_revenue_songs(enriched)) == [("S1", 40), ("S2", 20), ("S9", 5)]
    assert rows(reports.top_unsubscribed_users(enriched)) == [("U3", 80), ("U1", 20), ("U4", 5)]


def test_unparseable_mobile_time_fails_the_job(spark):
    web = spark.createDataFrame([], WEB_SCHEMA)
    mobile = spark.createDataFrame([("m.txt", 1, None, "U1,S1,A1,abc,10,20,X,ST1,0,1,0")], MOBILE_SCHEMA)
    with pytest.raises(Exception, match="non-numeric mobile event time"):
        conform_plays(web, mobile, FAITHFUL).collect()


def test_unparseable_web_time_fails_the_job(spark):
    web = spark.createDataFrame(
        [("w.xml", 1, None, "U1", "S1", "A1", "yesterday", "", "", "X", "ST1", "0", "1", "0")], WEB_SCHEMA
    )
    mobile = spark.createDataFrame([], MOBILE_SCHEMA)
    with pytest.raises(Exception, match="unparseable web event time"):
        conform_plays(web, mobile, FAITHFUL).collect()


def test_web_times_are_utc_milliseconds_whatever_the_session_zone(spark):
    web = spark.createDataFrame(
        [("w.xml", 1, None, "U1", "S1", "", "2024-01-01 00:00:00", "2024-01-01 00:00:00", "2024-01-01 00:03:00",
          "X", "ST1", "0", "1", None)],
        WEB_SCHEMA,
    )
    mobile = spark.createDataFrame([], MOBILE_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = conform_plays(web, mobile, FAITHFUL).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.event_ts, row.start_ts, row.end_ts) == (1704067200000, 1704067200000, 1704067380000)
    assert (row.artist_id, row.dislikes) == ("", "0")


def test_corrected_profile_keeps_blank_last_field_and_scales_units(spark):
    from playlytics.profile import CORRECTED

    web = spark.createDataFrame([], WEB_SCHEMA)
    mobile = spark.createDataFrame(
        [("m.txt", 1, None, "U1,S1,A1,1,10,20,X,ST1,0,1,"), ("m.txt", 2, None, "U1,S1,A1,1,10,20,X,ST1,0,1,0,extra")],
        MOBILE_SCHEMA,
    )
    rows = conform_plays(web, mobile, CORRECTED).select("row_no", "start_ts", "dislikes").collect()
    assert [tuple(r) for r in rows] == [(1, 10_000, "0")]
