"""Reference SQL (DuckDB dialect) for the file readers, over the stored tables.

Reading the feed files back must give the conformed play fields of the
stored rows, and reading the lookup load files the stored load rows with
subscription bounds as decimal text.
"""

from __future__ import annotations

from playlytics.operators.enriched_plays_sql import ENRICHED_PLAYS_FAITHFUL_CTE as _F

_FIELDS = "user_id, song_id, artist_id, event_ts, start_ts, end_ts, geo_cd, station_id, end_type, likes, dislikes"

WEB_PLAY_FIELDS_SQL = _F + f"SELECT {_FIELDS} FROM plays WHERE source = 'web'"
MOBILE_PLAY_FIELDS_SQL = _F + f"SELECT {_FIELDS} FROM plays WHERE source = 'mobile'"

LOOKUP_FILE_ROWS_SQL = """
SELECT 'station_geo' AS lookup, load_id, line_no, station_id AS stored_key, geo_cd AS value,
       NULL::VARCHAR AS value2 FROM station_geo
UNION ALL
SELECT 'song_artist', load_id, line_no, song_id, artist_id, NULL FROM song_artist
UNION ALL
SELECT 'user_artists', load_id, line_no, user_id, artist_ids, NULL FROM user_artists
UNION ALL
SELECT 'subscriptions', load_id, line_no, user_id, coalesce(CAST(sub_start AS VARCHAR), ''),
       coalesce(CAST(sub_end AS VARCHAR), '') FROM subscriptions
"""
