"""Jobs for listening analyses, rankings, sessions, duplicates and lookup audits.

Each job reads a data set folder and returns a lazy DataFrame.  Listening
analyses use corrected-profile plays (all times in milliseconds) unless the
job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators import analytics, approx, co_listening, duplicates, graph, lookups, rankings
from playlytics.plans import stores
from playlytics.plans.inputs import enriched, judged, plays
from playlytics.plans.workspace import fresh_subdir
from playlytics.profile import CORRECTED, FAITHFUL
from playlytics.sources.tables import PlaySources, read_table


def _corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched(spark, base_dir, CORRECTED)


def daily_station_reach_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_station_reach(_corrected(spark, base_dir))


def listening_time_by_geo_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.listening_time_by_geo(_corrected(spark, base_dir))


def listening_time_by_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.listening_time_by_hour(_corrected(spark, base_dir))


def user_listening_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.user_listening_summary(_corrected(spark, base_dir))


def song_engagement_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.song_engagement_stats(_corrected(spark, base_dir))


def artist_royalty_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.artist_royalty_time(_corrected(spark, base_dir))


def follower_share_by_artist_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.follower_share_by_artist(_corrected(spark, base_dir))


def like_dislike_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.like_dislike_conflicts(_corrected(spark, base_dir))


def end_type_mix_by_song_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.end_type_mix_by_song(_corrected(spark, base_dir))


def daily_active_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_active_users(_corrected(spark, base_dir))


def mixed_user_type_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.mixed_user_type_users(_corrected(spark, base_dir))


def station_play_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.station_play_share(plays(spark, base_dir, FAITHFUL))


def subscribed_share_by_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.subscribed_share_by_day(_corrected(spark, base_dir))


def lapsed_subscriber_listening_job(spark: SparkSession, base_dir: str) -> DataFrame:
    subs = lookups.subscription_current(read_table(spark, base_dir, "subscriptions"))
    return analytics.lapsed_subscriber_listening(_corrected(spark, base_dir), subs)


def unknown_reference_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = PlaySources.load(spark, base_dir)
    user_keys = (
        lookups.user_artists_current(src.user_artists)
        .select("user_id")
        .unionByName(lookups.subscription_current(src.subscriptions).select("user_id"))
    )
    return analytics.unknown_reference_ids(
        plays(spark, base_dir, FAITHFUL),
        lookups.station_geo_current(src.station_geo).select("station_id"),
        lookups.song_artist_current(src.song_artist).select("song_id"),
        user_keys,
    )


def unplayed_catalog_songs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    songs = lookups.song_artist_current(read_table(spark, base_dir, "song_artist"))
    return analytics.unplayed_catalog_songs(plays(spark, base_dir, FAITHFUL), songs)


def station_geo_disagreement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    stations = lookups.station_geo_current(read_table(spark, base_dir, "station_geo"))
    return analytics.station_geo_disagreement(plays(spark, base_dir, FAITHFUL), stations).select(
        "station_id", "lookup_geo_cd", "n_plays", "n_differ", "differ_share"
    )


def artist_follower_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    follows = lookups.follows_current(read_table(spark, base_dir, "user_artists"))
    return analytics.artist_follower_counts(follows, enriched(spark, base_dir, FAITHFUL))


def top_songs_per_geo_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.top_songs_per_geo(_corrected(spark, base_dir))


def top_artists_per_station_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.top_artists_per_station(_corrected(spark, base_dir))


def user_artist_affinity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.user_artist_affinity(judged(spark, base_dir, CORRECTED))


def user_listening_percentiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.user_listening_percentiles(_corrected(spark, base_dir))


def retention_cohorts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.retention_cohorts(_corrected(spark, base_dir))


def listening_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.listening_sessions(_corrected(spark, base_dir))


def session_length_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.session_length_quantiles(_corrected(spark, base_dir))


def duplicate_plays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicates.duplicate_plays(plays(spark, base_dir, FAITHFUL))


def dedupe_plays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicates.dedupe_plays(plays(spark, base_dir, FAITHFUL))


def file_arrival_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = PlaySources.load(spark, base_dir)
    return duplicates.file_arrival_audit(src.web_records, src.mobile_lines, judged(spark, base_dir, FAITHFUL))


def lookup_current_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = PlaySources.load(spark, base_dir)
    return lookups.lookup_current(src.station_geo, src.song_artist, src.user_artists)


def subscription_current_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.subscription_current(read_table(spark, base_dir, "subscriptions"))


def _all_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.all_lookup_rows({name: read_table(spark, base_dir, name) for name in lookups.LOOKUP_SPECS})


def lookup_key_collisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.key_collisions(_all_rows(spark, base_dir))


def lookup_change_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = lookups.change_history_rows({name: read_table(spark, base_dir, name) for name in lookups.LOOKUP_SPECS})
    return lookups.change_history(rows)


def subscription_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.subscription_anomalies(lookups.subscription_current(read_table(spark, base_dir, "subscriptions")))


def lookup_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge each lookup's newest load into a keyed table built from its earlier loads.

    The earlier loads are written as a snapshot first; the merge is written
    as a new snapshot beside it, and each key is classified by comparing the
    two.
    """
    rows = _all_rows(spark, base_dir)
    newest = {r.lookup: r.newest for r in rows.groupBy("lookup").agg(F.max("load_id").alias("newest")).collect()}
    store = fresh_subdir(spark, "keyed_upsert")
    out = None
    for lookup, load in sorted(newest.items()):
        own = rows.filter(F.col("lookup") == lookup)
        stores.apply_loads(spark, store, lookup, own.filter(F.col("load_id") < load))
        merged = stores.upsert_with_changes(spark, store, lookup, own.filter(F.col("load_id") == load))
        out = merged if out is None else out.unionByName(merged)
    return out


LOOKUP_REPLAY_LOAD = 3


def lookup_as_of_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lookups as they stood after load 3, for replaying an old run."""
    return lookups.keyed_tables_as_of(_all_rows(spark, base_dir), LOOKUP_REPLAY_LOAD)


def lookup_keyed_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed tables after every load (one row per lookup and stored key)."""
    return lookups.keyed_tables(_all_rows(spark, base_dir))


def approx_station_reach_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_station_reach(enriched(spark, base_dir, FAITHFUL))


def approx_daily_active_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(_corrected(spark, base_dir))


def approx_song_duration_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_song_duration_quantiles(_corrected(spark, base_dir))


def approx_user_listening_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_user_listening_quantiles(_corrected(spark, base_dir))


def listener_communities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.listener_communities(lookups.follows_current(read_table(spark, base_dir, "user_artists")))


def artist_co_listening_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return co_listening.artist_co_listening(_corrected(spark, base_dir))


def similar_artists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return co_listening.similar_artists(_corrected(spark, base_dir))
