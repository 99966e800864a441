"""Column functions against plain-Python statements of the same rules, on generated odd strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlytics.functions import clamped_duration, cut_key, digits_to_long, field_count, follow_list, utc_date, utc_hour

# Small alphabet so delimiters, spaces and line breaks are frequent.
TEXT = st.text(alphabet=list("ab,& \r\n1"), max_size=12)


def _fields(line: str) -> int:
    return len(line.rstrip(",").split(","))


def _follows(text: str) -> list[str]:
    stripped = text.rstrip("&")
    return [] if stripped == "" else stripped.split("&")


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_text_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v", field_count("v").alias("n"), follow_list("v").alias("follows"), cut_key("v").alias("key")
    ).collect()
    for r in rows:
        assert r.n == _fields(r.v), r.v
        assert r.follows == _follows(r.v), r.v
        assert r.key == r.v.split(" ", 1)[0], r.v


def test_digits_and_durations(spark):
    df = spark.createDataFrame([("", 5, 3), ("42", 3, 5), ("+7", 3, 3), ("-3", 0, 10)], "v string, s bigint, e bigint")
    got = df.select(digits_to_long("v", "test value").alias("n"), clamped_duration("s", "e").alias("d")).collect()
    assert [(r.n, r.d) for r in got] == [(0, 0), (42, 2), (7, 0), (-3, 10)]


def test_non_digits_fail(spark):
    import pytest

    for bad in (" 12", "12\r", "1.5", "abc", "99999999999999999999"):
        df = spark.createDataFrame([(bad,)], "v string")
        with pytest.raises(Exception, match="non-numeric test value"):
            df.select(digits_to_long("v", "test value")).collect()


def test_utc_day_and_hour_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = spark.range(1).select(
            utc_date(F.lit(1_772_323_199_000)).alias("d"), utc_hour(F.lit(1_772_323_199_000)).alias("h")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (str(row.d), row.h) == ("2026-02-28", 23)
