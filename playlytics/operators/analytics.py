"""Listening analyses over enriched plays.

All functions take enriched plays (normally of the corrected profile, where
every time is in epoch milliseconds) and return aggregated DataFrames.  They
use partial (map-side) aggregation throughout, so a hot station, song or
account is pre-aggregated in every task before any shuffle.  Shares divide by
a total computed as a scalar subquery over the same aggregate, which Spark
runs once and reuses; no row-level data reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.functions import clamped_duration, utc_date, utc_hour, utc_timestamp


def _valid(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("is_valid"))


def _duration():
    return clamped_duration("start_ts", "end_ts")


def _count():
    return F.count(F.lit(1))


def _share(numerator: str, denominator) -> F.Column:
    return (F.col(numerator) / denominator).cast("double")


def daily_station_reach(enriched: DataFrame) -> DataFrame:
    """Per UTC day and station: distinct users who liked a valid play there."""
    return (
        _valid(enriched)
        .filter(F.col("likes") == "1")
        .groupBy(utc_date("start_ts").alias("day"), "station_id")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )


def listening_time_by_geo(enriched: DataFrame) -> DataFrame:
    """Per resolved geo: plays, distinct listeners and listening time."""
    return (
        _valid(enriched)
        .groupBy("resolved_geo_cd")
        .agg(_count().alias("n_plays"), F.count_distinct("user_id").alias("n_users"), F.sum(_duration()).alias("total_ms"))
    )


def listening_time_by_hour(enriched: DataFrame) -> DataFrame:
    """Per feed and UTC hour of day: plays and listening time."""
    return (
        _valid(enriched)
        .groupBy("source", utc_hour("start_ts").alias("hour"))
        .agg(_count().alias("n_plays"), F.sum(_duration()).alias("total_ms"))
    )


def user_listening_summary(enriched: DataFrame) -> DataFrame:
    """One profile row per listener."""
    return (
        _valid(enriched)
        .groupBy("user_id")
        .agg(
            _count().alias("n_plays"),
            F.count_distinct("song_id").alias("n_songs"),
            F.count_distinct("resolved_artist_id").alias("n_artists"),
            F.count_if(F.col("likes") == "1").alias("n_liked"),
            F.sum(_duration()).alias("total_ms"),
            utc_timestamp(F.min("start_ts")).alias("first_start"),
            utc_timestamp(F.max("start_ts")).alias("last_start"),
            F.count_if(F.col("is_subscribed")).alias("n_subscribed"),
        )
    )


def song_engagement_stats(enriched: DataFrame) -> DataFrame:
    """Per song: plays, likes, dislikes, plays with end type 0 and the like share."""
    return (
        _valid(enriched)
        .groupBy("song_id")
        .agg(
            _count().alias("n_plays"),
            F.count_if(F.col("likes") == "1").alias("n_likes"),
            F.count_if(F.col("dislikes") == "1").alias("n_dislikes"),
            F.count_if(F.col("end_type") == "0").alias("n_end_type_0"),
        )
        .withColumn("like_share", _share("n_likes", F.col("n_plays")))
    )


def artist_royalty_time(enriched: DataFrame) -> DataFrame:
    """Listening time per resolved artist and its share of all valid listening."""
    per_artist = (
        _valid(enriched)
        .groupBy("resolved_artist_id")
        .agg(_count().alias("n_plays"), F.count_distinct("user_id").alias("n_users"), F.sum(_duration()).alias("total_ms"))
    )
    total = per_artist.select(F.sum("total_ms")).scalar()
    share = F.when(total == 0, F.lit(0.0)).otherwise(_share("total_ms", total))
    return per_artist.withColumn("share", share)


def follower_share_by_artist(enriched: DataFrame) -> DataFrame:
    """Per resolved artist: valid plays, plays by followers, their share and distinct followers."""
    follower_user = F.when(F.col("is_follower"), F.col("user_id"))
    return (
        _valid(enriched)
        .groupBy("resolved_artist_id")
        .agg(
            _count().alias("n_plays"),
            F.count_if(F.col("is_follower")).alias("n_follower_plays"),
            F.count_distinct(follower_user).alias("n_followers_playing"),
        )
        .select(
            "resolved_artist_id",
            "n_plays",
            "n_follower_plays",
            _share("n_follower_plays", F.col("n_plays")).alias("follower_share"),
            "n_followers_playing",
        )
    )


def like_dislike_conflicts(enriched: DataFrame) -> DataFrame:
    """Per song with at least one play both liked and disliked: conflicts and all valid plays."""
    conflict = (F.col("likes") == "1") & (F.col("dislikes") == "1")
    return (
        _valid(enriched)
        .groupBy("song_id")
        .agg(F.count_if(conflict).alias("n_conflicts"), _count().alias("n_plays"))
        .filter(F.col("n_conflicts") > 0)
    )


def end_type_mix_by_song(enriched: DataFrame) -> DataFrame:
    """Per song and end type code: plays and share of the song's valid plays.

    The share's denominator is a window over the already aggregated rows of
    one song (a handful of end types), never over raw plays.
    """
    per_type = _valid(enriched).groupBy("song_id", "end_type").agg(_count().alias("n_plays"))
    song_total = F.sum("n_plays").over(Window.partitionBy("song_id"))
    return per_type.withColumn("share", (F.col("n_plays") / song_total).cast("double"))


def daily_active_users(enriched: DataFrame) -> DataFrame:
    """Per UTC day: distinct listeners, distinct subscribed listeners, plays and listening time."""
    return (
        _valid(enriched)
        .groupBy(utc_date("start_ts").alias("day"))
        .agg(
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct(F.when(F.col("is_subscribed"), F.col("user_id"))).alias("n_subscribed_users"),
            _count().alias("n_plays"),
            F.sum(_duration()).alias("total_ms"),
        )
    )


def mixed_user_type_users(enriched: DataFrame) -> DataFrame:
    """Users with valid plays both inside and outside their subscription, with time on each side."""
    sub = F.col("is_subscribed")
    return (
        _valid(enriched)
        .groupBy("user_id")
        .agg(
            F.sum(F.when(sub, _duration()).otherwise(0)).alias("subscribed_ms"),
            F.sum(F.when(~sub, _duration()).otherwise(0)).alias("unsubscribed_ms"),
            _count().alias("n_plays"),
            F.count_if(sub).alias("_n_sub"),
            F.count_if(~sub).alias("_n_unsub"),
        )
        .filter((F.col("_n_sub") > 0) & (F.col("_n_unsub") > 0))
        .drop("_n_sub", "_n_unsub")
    )


def station_play_share(plays: DataFrame) -> DataFrame:
    """Each station's share of all plays (valid or not), to show load skew."""
    per_station = plays.groupBy("station_id").agg(_count().alias("n_plays"))
    total = per_station.select(F.sum("n_plays")).scalar()
    return per_station.withColumn("share", _share("n_plays", total))


def subscribed_share_by_day(enriched: DataFrame) -> DataFrame:
    """Per UTC day: subscribed and unsubscribed listening time and the subscribed share."""
    sub = F.col("is_subscribed")
    per_day = (
        _valid(enriched)
        .groupBy(utc_date("start_ts").alias("day"))
        .agg(
            F.sum(F.when(sub, _duration()).otherwise(0)).alias("subscribed_ms"),
            F.sum(F.when(~sub, _duration()).otherwise(0)).alias("unsubscribed_ms"),
        )
    )
    both = F.col("subscribed_ms") + F.col("unsubscribed_ms")
    return per_day.withColumn(
        "subscribed_share", F.when(both == 0, F.lit(None).cast("double")).otherwise(_share("subscribed_ms", both))
    )


def lapsed_subscriber_listening(enriched: DataFrame, subscriptions_current: DataFrame) -> DataFrame:
    """Listening after a user's subscription ended (bounds in seconds, scaled to ms)."""
    subs = subscriptions_current.select(
        "user_id", (F.col("sub_start") * 1000).alias("sub_start_ms"), (F.col("sub_end") * 1000).alias("sub_end_ms")
    ).filter(~((F.col("sub_start_ms") == 0) & (F.col("sub_end_ms") == 0)) & (F.col("sub_end_ms") > 0))
    lapsed = (
        _valid(enriched)
        .join(subs, "user_id")
        .filter(F.col("start_ts") > F.col("sub_end_ms"))
    )
    return lapsed.groupBy("user_id", "sub_end_ms").agg(
        _count().alias("n_lapsed_plays"),
        F.sum(_duration()).alias("lapsed_ms"),
        utc_timestamp(F.max("start_ts")).alias("last_start"),
    )


def unknown_reference_ids(plays: DataFrame, station_keys: DataFrame, song_keys: DataFrame, user_keys: DataFrame) -> DataFrame:
    """Plays naming a station, song or user that no lookup knows, per unknown id.

    Plays are first reduced to counts per id (map-side), so the anti-joins
    run on distinct ids, not on plays.
    """

    def unknown(kind: str, column: str, keys: DataFrame) -> DataFrame:
        counts = (
            plays.filter(F.col(column) != "")
            .groupBy(F.col(column).alias("id"))
            .agg(_count().alias("n_plays"))
        )
        return counts.join(keys.select(F.col(keys.columns[0]).alias("id")), "id", "left_anti").select(
            F.lit(kind).alias("kind"), "id", "n_plays"
        )

    return (
        unknown("station", "station_id", station_keys)
        .unionByName(unknown("song", "song_id", song_keys))
        .unionByName(unknown("user", "user_id", user_keys))
    )


def unplayed_catalog_songs(plays: DataFrame, song_current: DataFrame) -> DataFrame:
    """Current catalog songs that no play names."""
    played = plays.select("song_id").distinct()
    return song_current.join(played, "song_id", "left_anti").select(
        "song_id", F.col("lookup_artist_id").alias("artist_id")
    )


def station_geo_disagreement(plays: DataFrame, station_current: DataFrame) -> DataFrame:
    """Per known station: plays with a given geo and how often it differs from the lookup's."""
    per_geo = (
        plays.filter(F.col("geo_cd") != "").groupBy("station_id", "geo_cd").agg(_count().alias("n"))
    )
    joined = per_geo.join(station_current, "station_id")
    return (
        joined.groupBy("station_id", "lookup_geo_cd")
        .agg(
            F.sum("n").alias("n_plays"),
            F.sum(F.when(F.col("geo_cd") != F.col("lookup_geo_cd"), F.col("n")).otherwise(0)).alias("n_differ"),
        )
        .withColumn("differ_share", _share("n_differ", F.col("n_plays")))
    )


def artist_follower_counts(follows: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per followed artist: distinct followers, and distinct followers who played it validly.

    ``follows`` has ``user_id`` and the ``follows`` array of the current lookup.
    """
    followers = (
        follows.select("user_id", F.explode("follows").alias("artist_id"))
        .filter(F.col("artist_id") != "")
        .groupBy("artist_id")
        .agg(F.count_distinct("user_id").alias("n_followers"))
    )
    playing = (
        _valid(enriched)
        .filter(F.col("is_follower"))
        .groupBy(F.col("resolved_artist_id").alias("artist_id"))
        .agg(F.count_distinct("user_id").alias("n_followers_playing"))
    )
    return followers.join(playing, "artist_id", "left").select(
        "artist_id", "n_followers", F.coalesce("n_followers_playing", F.lit(0)).alias("n_followers_playing")
    )
