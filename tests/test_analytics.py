"""Listening analyses, rankings, duplicates and lookup audits agree with their reference SQL."""

from __future__ import annotations

import pytest

from playlytics.operators import analytics_sql as S
from playlytics.plans import analytics_jobs as J
from tests.oracle import DATA_SETS, assert_same

CASES = [
    (J.daily_station_reach_job, S.DAILY_STATION_REACH_SQL),
    (J.listening_time_by_geo_job, S.LISTENING_TIME_BY_GEO_SQL),
    (J.listening_time_by_hour_job, S.LISTENING_TIME_BY_HOUR_SQL),
    (J.user_listening_summary_job, S.USER_LISTENING_SUMMARY_SQL),
    (J.song_engagement_stats_job, S.SONG_ENGAGEMENT_STATS_SQL),
    (J.artist_royalty_time_job, S.ARTIST_ROYALTY_TIME_SQL),
    (J.follower_share_by_artist_job, S.FOLLOWER_SHARE_BY_ARTIST_SQL),
    (J.like_dislike_conflicts_job, S.LIKE_DISLIKE_CONFLICTS_SQL),
    (J.end_type_mix_by_song_job, S.END_TYPE_MIX_BY_SONG_SQL),
    (J.daily_active_users_job, S.DAILY_ACTIVE_USERS_SQL),
    (J.mixed_user_type_users_job, S.MIXED_USER_TYPE_USERS_SQL),
    (J.station_play_share_job, S.STATION_PLAY_SHARE_SQL),
    (J.subscribed_share_by_day_job, S.SUBSCRIBED_SHARE_BY_DAY_SQL),
    (J.lapsed_subscriber_listening_job, S.LAPSED_SUBSCRIBER_LISTENING_SQL),
    (J.unknown_reference_ids_job, S.UNKNOWN_REFERENCE_IDS_SQL),
    (J.unplayed_catalog_songs_job, S.UNPLAYED_CATALOG_SONGS_SQL),
    (J.station_geo_disagreement_job, S.STATION_GEO_DISAGREEMENT_SQL),
    (J.artist_follower_counts_job, S.ARTIST_FOLLOWER_COUNTS_SQL),
    (J.top_songs_per_geo_job, S.TOP_SONGS_PER_GEO_SQL),
    (J.top_artists_per_station_job, S.TOP_ARTISTS_PER_STATION_SQL),
    (J.user_artist_affinity_job, S.USER_ARTIST_AFFINITY_SQL),
    (J.user_listening_percentiles_job, S.USER_LISTENING_PERCENTILES_SQL),
    (J.retention_cohorts_job, S.RETENTION_COHORTS_SQL),
    (J.listening_sessions_job, S.LISTENING_SESSIONS_SQL),
    (J.duplicate_plays_job, S.DUPLICATE_PLAYS_SQL),
    (J.dedupe_plays_job, S.DEDUPE_PLAYS_SQL),
    (J.file_arrival_audit_job, S.FILE_ARRIVAL_AUDIT_SQL),
    (J.lookup_current_job, S.LOOKUP_CURRENT_SQL),
    (J.subscription_current_job, S.SUBSCRIPTION_CURRENT_SQL),
    (J.lookup_key_collisions_job, S.LOOKUP_KEY_COLLISIONS_SQL),
    (J.lookup_change_history_job, S.LOOKUP_CHANGE_HISTORY_SQL),
    (J.subscription_anomalies_job, S.SUBSCRIPTION_ANOMALIES_SQL),
    (J.lookup_upsert_job, S.LOOKUP_UPSERT_SQL),
    (J.lookup_as_of_load_job, S.LOOKUP_AS_OF_LOAD_SQL),
    (J.lookup_keyed_tables_job, S.LOOKUP_KEYED_TABLES_SQL),
]


@pytest.mark.parametrize("data_set", sorted(DATA_SETS))
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_set, job, sql):
    assert_same(job(spark, DATA_SETS[data_set]), DATA_SETS[data_set], sql)
