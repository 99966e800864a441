"""Conform the two raw play feeds into one typed play table.

Web plays come as XML records whose elements are text; mobile plays come as
unquoted comma-separated lines read by position.  Both become the same eleven
play fields plus ``source``, ``file_name``, ``row_no`` and the file's
``arrived_at``.  Missing values become the sentinels "" and 0; nothing is
trimmed or case-folded.  Web times are epoch milliseconds; mobile times are
epoch seconds unless the profile normalises units.

Lines or records that are dropped here are kept aside by the quarantine
functions, so that every raw row is accounted for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions import (
    blank_if_null,
    default_flag,
    digits_to_long,
    field_count,
    utc_millis,
)
from playlytics.profile import FAITHFUL, Profile

# The eleven play fields, in feed order.
PLAY_FIELDS = (
    "user_id",
    "song_id",
    "artist_id",
    "event_ts",
    "start_ts",
    "end_ts",
    "geo_cd",
    "station_id",
    "end_type",
    "likes",
    "dislikes",
)
TIME_FIELDS = ("event_ts", "start_ts", "end_ts")
PLAY_COLUMNS = ("source", "file_name", "row_no") + PLAY_FIELDS

# Web record element text columns, in play-field order.
WEB_TEXT_COLUMNS = (
    "user_id",
    "song_id",
    "artist_id",
    "event_time",
    "start_time",
    "end_time",
    "geo_cd",
    "station_id",
    "song_end_type",
    "likes",
    "dislikes",
)

MOBILE_FIELD_COUNT = 11


def web_plays_from_text(records: DataFrame, profile: Profile = FAITHFUL) -> DataFrame:
    """Typed plays from web records whose eleven elements are text columns.

    ``records`` has the columns of ``WEB_TEXT_COLUMNS`` (NULL for a missing
    element) and may carry further columns, which are kept.  A record naming
    no user, song or artist is dropped.
    """
    text = {name: blank_if_null(name) for name in WEB_TEXT_COLUMNS}
    fields: dict[str, Column] = {
        "user_id": text["user_id"],
        "song_id": text["song_id"],
        "artist_id": text["artist_id"],
        "event_ts": utc_millis(text["event_time"], "web event time", profile.web_timezone),
        "start_ts": utc_millis(text["start_time"], "web start time", profile.web_timezone),
        "end_ts": utc_millis(text["end_time"], "web end time", profile.web_timezone),
        "geo_cd": text["geo_cd"],
        "station_id": text["station_id"],
        "end_type": text["song_end_type"],
        "likes": default_flag(text["likes"]),
        "dislikes": default_flag(text["dislikes"]),
    }
    kept = records.filter(~web_record_is_blank())
    extra = [c for c in records.columns if c not in WEB_TEXT_COLUMNS]
    return kept.select(*extra, *(fields[n].alias(n) for n in PLAY_FIELDS))


def web_record_is_blank() -> Column:
    """True for a web record whose user, song and artist are each NULL or ""."""
    return (
        (blank_if_null("user_id") == "")
        & (blank_if_null("song_id") == "")
        & (blank_if_null("artist_id") == "")
    )


def conform_web(web_records: DataFrame, profile: Profile = FAITHFUL) -> DataFrame:
    """Plays of the stored web feed: one row per kept record, repeats kept."""
    plays = web_plays_from_text(web_records, profile)
    return plays.select(
        F.lit("web").alias("source"),
        "file_name",
        F.col("record_no").cast("int").alias("row_no"),
        "arrived_at",
        *PLAY_FIELDS,
    )


def _mobile_keep(line: Column, profile: Profile) -> Column:
    keep = field_count(line) == MOBILE_FIELD_COUNT
    if profile.keep_trailing_blanks:
        keep = keep | (F.size(F.split(line, ",", -1)) == MOBILE_FIELD_COUNT)
    return keep


def mobile_plays_from_lines(lines: DataFrame, profile: Profile = FAITHFUL, line_col: str = "line") -> DataFrame:
    """Typed plays from raw mobile lines, read by position.

    A line is kept when it has exactly eleven fields once all trailing commas
    are removed (and, under ``keep_trailing_blanks``, also when it has eleven
    fields counting trailing empty ones).  Times must be digits or blank;
    anything else fails the job.  Other columns of ``lines`` are kept.
    """
    line = F.col(line_col)
    fields = F.split(line, ",", -1)
    scale = 1000 if profile.normalize_units else 1

    def field(i: int) -> Column:
        return F.get(fields, i)

    def time(i: int, what: str) -> Column:
        value = digits_to_long(field(i), what)
        return value * scale if scale != 1 else value

    typed: dict[str, Column] = {
        "user_id": field(0),
        "song_id": field(1),
        "artist_id": field(2),
        "event_ts": time(3, "mobile event time"),
        "start_ts": time(4, "mobile start time"),
        "end_ts": time(5, "mobile end time"),
        "geo_cd": field(6),
        "station_id": field(7),
        "end_type": field(8),
        "likes": default_flag(field(9)),
        "dislikes": default_flag(field(10)),
    }
    extra = [c for c in lines.columns if c != line_col]
    kept = lines.filter(_mobile_keep(line, profile))
    return kept.select(*extra, *(typed[n].alias(n) for n in PLAY_FIELDS))


def conform_mobile(mobile_lines: DataFrame, profile: Profile = FAITHFUL) -> DataFrame:
    """Plays of the stored mobile feed: one row per kept line, repeats kept."""
    plays = mobile_plays_from_lines(mobile_lines, profile)
    return plays.select(
        F.lit("mobile").alias("source"),
        "file_name",
        F.col("line_no").cast("int").alias("row_no"),
        "arrived_at",
        *PLAY_FIELDS,
    )


def conform_plays(web_records: DataFrame, mobile_lines: DataFrame, profile: Profile = FAITHFUL) -> DataFrame:
    """Both feeds as one play table (union all; duplicates stay).

    Columns are ``PLAY_COLUMNS`` plus ``arrived_at``; callers select what
    they report, and column pruning drops the rest at the scan.
    """
    return conform_web(web_records, profile).unionByName(conform_mobile(mobile_lines, profile))


def mobile_line_quarantine(mobile_lines: DataFrame) -> DataFrame:
    """Mobile lines that the eleven-field rule drops, with their field count and reason."""
    n = field_count("line")
    return (
        mobile_lines.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line", n.alias("n_fields"))
        .filter(F.col("n_fields") != MOBILE_FIELD_COUNT)
        .withColumn(
            "reason",
            F.when(F.col("n_fields") < MOBILE_FIELD_COUNT, F.lit("too_few_fields")).otherwise(F.lit("too_many_fields")),
        )
    )


def web_record_quarantine(web_records: DataFrame) -> DataFrame:
    """Web records dropped because they name no user, song or artist."""
    return web_records.filter(web_record_is_blank()).select(
        "file_name", F.col("record_no").cast("int").alias("record_no"), "station_id", "start_time"
    )


def ingest_counts(plays: DataFrame) -> DataFrame:
    """Kept plays from the web feed, from the mobile feed and in total (three rows)."""
    totals = plays.agg(
        F.count_if(F.col("source") == "web").alias("web"),
        F.count_if(F.col("source") == "mobile").alias("mobile"),
        F.count(F.lit(1)).alias("all"),
    )
    return totals.select(
        F.inline(
            F.array(
                *(
                    F.struct(F.lit(name).alias("source"), F.col(name).cast("bigint").alias("n_rows"))
                    for name in ("web", "mobile", "all")
                )
            )
        )
    )
