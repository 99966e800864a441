"""Enrich conformed plays: repair geo and artist, flag follower, subscriber, validity.

Three left equi-joins against lookups already reduced to one row per key, so
the play count never changes; follows and subscriptions are joined together, by
user.  Only plays without an artist of their own meet the song lookup, which grows
with the catalog; the others need not be shuffled by song.  Songs and users are joined by
shuffled hash: a task holds its part of the lookup, one row per key, and plays pass by
unsorted, so they are never spilled.  Stations are few, and Spark broadcasts them when
their size allows.  Adaptive execution splits hot keys (a shared account, the blank
user) when the lookups are stored tables (``CurrentLookups.stored``); it cannot
when they are aggregated within the same query.

Validity doesn't depend on the user's entry, so callers that need neither
``is_follower`` nor ``is_subscribed`` take ``judge_plays``, which leaves that join out.

Invalid plays stay; ``invalid_reason`` names the first rule a play fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions import list_contains
from playlytics.operators.lookups import CurrentLookups
from playlytics.profile import FAITHFUL, Profile
from playlytics.sources.feeds import PLAY_COLUMNS

INVALID = "Invalid"

ENRICHED_COLUMNS = PLAY_COLUMNS + (
    "resolved_geo_cd",
    "resolved_artist_id",
    "is_follower",
    "is_subscribed",
    "is_valid",
    "invalid_reason",
)

# Validity rules in the order they are checked; the first failure names the play.
VALIDITY_RULES = (
    ("user", lambda: F.col("user_id") == ""),
    ("song", lambda: F.col("song_id") == ""),
    ("artist", lambda: F.col("resolved_artist_id") == INVALID),
    ("geo", lambda: F.col("resolved_geo_cd") == INVALID),
    ("event_time", lambda: F.col("event_ts") == 0),
    ("start_time", lambda: F.col("start_ts") == 0),
    ("end_before_start", lambda: F.col("end_ts") < F.col("start_ts")),
)


def _repair(given: str, looked_up: str) -> Column:
    """What stands in for a blank given value: the lookup's, else the in-band marker; NULL where one is given."""
    return F.when(F.col(given) != "", F.lit(None)).otherwise(F.coalesce(F.col(looked_up), F.lit(INVALID)))


def first_failed_rule() -> Column:
    reason = None
    for name, rule in VALIDITY_RULES:
        failed = rule()
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason


def _with_song_artist(plays: DataFrame, song_artist: DataFrame) -> DataFrame:
    """Add ``lookup_artist_id``, the song's artist, to plays that name no artist; NULL for the others."""
    songs = song_artist.hint("shuffle_hash")
    if plays.isStreaming:  # a stream is read once
        return plays.join(songs, "song_id", "left")
    nameless = F.coalesce(F.col("artist_id") == "", F.lit(False))
    named = plays.filter(~nameless).withColumn("lookup_artist_id", F.lit(None).cast("string"))
    return plays.filter(nameless).join(songs, "song_id", "left").unionByName(named)


def _with_repairs(plays: DataFrame, lookups: CurrentLookups) -> DataFrame:
    """Add the repairs of blank geo codes and artists; others stay NULL, so that no shuffle carries a value twice."""
    return _with_song_artist(plays, lookups.song_artist).join(lookups.station_geo, "station_id", "left").select(
        *plays.columns,
        _repair("geo_cd", "lookup_geo_cd").alias("_geo_repair"),
        _repair("artist_id", "lookup_artist_id").alias("_artist_repair"),
    )


def _resolved(plays: DataFrame) -> DataFrame:
    """Turn the repairs into ``resolved_geo_cd`` and ``resolved_artist_id``."""
    return plays.withColumns(
        {"resolved_geo_cd": F.coalesce("_geo_repair", "geo_cd"), "resolved_artist_id": F.coalesce("_artist_repair", "artist_id")}
    ).drop("_geo_repair", "_artist_repair")


def judge_plays(plays: DataFrame, lookups: CurrentLookups) -> DataFrame:
    """All columns of ``plays`` plus the repaired geo code and artist, ``is_valid`` and ``invalid_reason``."""
    return _resolved(_with_repairs(plays, lookups)).select(
        "*", first_failed_rule().isNull().alias("is_valid"), first_failed_rule().alias("invalid_reason")
    )


def enrich_plays(plays: DataFrame, lookups: CurrentLookups, profile: Profile = FAITHFUL) -> DataFrame:
    """Enriched plays: the play columns plus the six derived columns.

    Extra columns of ``plays`` (such as ``arrived_at``) are carried along.
    Subscription bounds are compared with ``start_ts`` as stored, or in
    milliseconds when the profile normalises units.
    """
    scale = 1000 if profile.normalize_units else 1
    users = lookups.per_user().select(
        "user_id",
        "follows",
        (F.col("sub_start") * scale).alias("_sub_start"),
        (F.col("sub_end") * scale).alias("_sub_end"),
    )
    has_interval = ~((F.col("_sub_start") == 0) & (F.col("_sub_end") == 0))
    within = (F.col("_sub_start") <= F.col("start_ts")) & (F.col("start_ts") <= F.col("_sub_end"))
    extra = [c for c in plays.columns if c not in PLAY_COLUMNS]
    return _resolved(_with_repairs(plays, lookups).join(users.hint("shuffle_hash"), "user_id", "left")).select(
        *PLAY_COLUMNS,
        "resolved_geo_cd",
        "resolved_artist_id",
        list_contains("follows", "resolved_artist_id").alias("is_follower"),
        F.coalesce(has_interval & within, F.lit(False)).alias("is_subscribed"),
        first_failed_rule().isNull().alias("is_valid"),
        first_failed_rule().alias("invalid_reason"),
        *extra,
    )
