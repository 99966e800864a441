"""The export and the five play reports, plus their building blocks.

Reports read enriched plays and use valid plays only.  Distinct-user counts
are ``count_distinct`` (Spark plans a two-level aggregation, so one hot
station or artist is pre-aggregated on the map side).  Every top-k is a sort
followed directly by ``limit``, which Spark runs as a per-partition top-k
(``TakeOrderedAndProject``) without a global sort.  Ties are broken by the
key, ascending, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions import clamped_duration

TOP_K = 10

# Output names of the export and reports, spelled as the report consumers know them.
ALL_RECORDS = "MusicDataAllRecords"
TOP_STATIONS = "Top10Stations"
DURATION_BY_USER_TYPE = "MusicDurationByUserType"
TOP_CONNECTED_ARTISTS = "Top10ConnectedArtists"
TOP_UNSUBSCRIBED_USERS = "Top10UnsubscribedUsers"
TOP_REVENUE_SONGS = "Top10SongsHavignMaximumRevenue"

# Export column names, in order, with the enriched column each comes from.
EXPORT_COLUMNS = (
    ("User_id", "user_id"),
    ("Songs_id", "song_id"),
    ("Artist_id", "artist_id"),
    ("Timestamp", "event_ts"),
    ("Start_ts", "start_ts"),
    ("End_ts", "end_ts"),
    ("Geo_cd", "geo_cd"),
    ("Station_id", "station_id"),
    ("Song_end_type", "end_type"),
    ("Likes", "likes"),
    ("Dislikes", "dislikes"),
    ("modified_Geo_cd", "resolved_geo_cd"),
    ("modified_Artist_id", "resolved_artist_id"),
    ("follower", "is_follower"),
    ("subscribed", "is_subscribed"),
    ("isValid", "is_valid"),
)


def valid():
    return F.col("is_valid")


def liked():
    return F.col("likes") == "1"


def top_k(df: DataFrame, key: str, measure: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``key`` ascending."""
    return df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)


def all_records(enriched: DataFrame) -> DataFrame:
    """Every enriched play under the export's sixteen names, flags as '1'/'0'."""
    cols = []
    for out, src in EXPORT_COLUMNS:
        c = F.col(src)
        if src.startswith("is_"):
            c = F.when(c, F.lit("1")).otherwise(F.lit("0"))
        cols.append(c.alias(out))
    return enriched.select(*cols)


def distinct_users_by(enriched: DataFrame, condition, key: str, key_alias: str) -> DataFrame:
    return (
        enriched.filter(valid() & condition)
        .groupBy(F.col(key).alias(key_alias))
        .agg(F.count_distinct("user_id").alias("total_music_count"))
    )


def top_stations(enriched: DataFrame, k: int = TOP_K) -> DataFrame:
    """Stations with the most distinct users who liked a valid play there."""
    return top_k(distinct_users_by(enriched, liked(), "station_id", "Station_id"), "Station_id", "total_music_count", k)


def duration_by_user_type(enriched: DataFrame) -> DataFrame:
    """Summed ``end_ts - start_ts`` of valid plays, by subscribed / unsubscribed play."""
    user_type = F.when(F.col("is_subscribed"), F.lit("Subscribed")).otherwise(F.lit("Unsubscribed"))
    return (
        enriched.filter(valid())
        .groupBy(user_type.alias("User_type"))
        .agg(F.sum(F.col("end_ts") - F.col("start_ts")).alias("total_duration_milliseconds"))
        .orderBy(F.col("total_duration_milliseconds").desc(), F.col("User_type"))
    )


def top_connected_artists(enriched: DataFrame, by_resolved: bool = False, k: int = TOP_K) -> DataFrame:
    """Artists with the most distinct following users who played them.

    By default plays group under the artist as given, so repaired plays fall
    under ""; ``by_resolved`` groups by the repaired artist instead.
    """
    key = "resolved_artist_id" if by_resolved else "artist_id"
    counts = distinct_users_by(enriched, F.col("is_follower"), key, "Artist_id")
    return top_k(counts, "Artist_id", "total_music_count", k)


def top_revenue_songs(enriched: DataFrame, k: int = TOP_K) -> DataFrame:
    """Songs with the most listening time over valid plays liked or with end type 0.

    "Revenue" is listening time; no rate is applied.  Zero totals stay.
    """
    sums = (
        enriched.filter(valid() & (liked() | (F.col("end_type") == "0")))
        .groupBy(F.col("song_id").alias("Songs_id"))
        .agg(F.sum(clamped_duration("start_ts", "end_ts")).alias("total_duration_milliseconds"))
    )
    return top_k(sums, "Songs_id", "total_duration_milliseconds", k)


def top_unsubscribed_users(enriched: DataFrame, k: int = TOP_K) -> DataFrame:
    """Users with the most listening time over valid plays begun outside their subscription."""
    sums = (
        enriched.filter(valid() & ~F.col("is_subscribed"))
        .groupBy(F.col("user_id").alias("User_id"))
        .agg(F.sum(clamped_duration("start_ts", "end_ts")).alias("total_duration_milliseconds"))
    )
    return top_k(sums, "User_id", "total_duration_milliseconds", k)


def pair_play_counts(enriched: DataFrame) -> DataFrame:
    """Plays per (station, user) among valid liked plays and per (artist, user) among valid follower plays.

    Plays are read once, and those of a heavy user are counted in every task before they meet.
    """

    def pair(kind: str, condition, key: str):
        return F.when(condition, F.struct(F.lit(kind).alias("kind"), F.col(key).alias("group_key"), F.col("user_id").alias("user_id")))

    pairs = F.array_compact(F.array(pair("station", liked(), "station_id"), pair("artist", F.col("is_follower"), "artist_id")))
    return (
        enriched.filter(valid())
        .select(F.inline(pairs))
        .groupBy("kind", "group_key", "user_id")
        .agg(F.count(F.lit(1)).alias("music_count"))
        .withColumn("capped_count", F.least(F.col("music_count"), F.lit(1)).cast("bigint"))
    )


def invalid_reason_counts(enriched: DataFrame) -> DataFrame:
    """Plays per feed by first failed validity rule, or 'valid'."""
    reason = F.coalesce(F.col("invalid_reason"), F.lit("valid"))
    return enriched.groupBy("source", reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_plays"))


# The five reports of a run, by output name.
REPORTS = {
    TOP_STATIONS: top_stations,
    DURATION_BY_USER_TYPE: duration_by_user_type,
    TOP_CONNECTED_ARTISTS: top_connected_artists,
    TOP_UNSUBSCRIBED_USERS: top_unsubscribed_users,
    TOP_REVENUE_SONGS: top_revenue_songs,
}
