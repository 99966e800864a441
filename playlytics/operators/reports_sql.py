"""Reference SQL (DuckDB dialect) for the export, the five reports and the play audits.

Each statement runs over the stored tables registered as views under their own
names and states what the matching DataFrame job returns.
"""

from __future__ import annotations

from playlytics.operators.enriched_plays_sql import (
    ENRICHED_PLAYS_CORRECTED_CTE as _C,
)
from playlytics.operators.enriched_plays_sql import (
    ENRICHED_PLAYS_FAITHFUL_CTE as _F,
)

_DURATION = "CASE WHEN end_ts > start_ts THEN end_ts - start_ts ELSE 0 END"

_TOP_STATIONS = """
SELECT station_id AS Station_id, count(DISTINCT user_id) AS total_music_count
FROM enriched_plays WHERE is_valid AND likes = '1'
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

_DURATION_BY_USER_TYPE = """
SELECT CASE WHEN is_subscribed THEN 'Subscribed' ELSE 'Unsubscribed' END AS User_type,
       CAST(sum(end_ts - start_ts) AS BIGINT) AS total_duration_milliseconds
FROM enriched_plays WHERE is_valid GROUP BY 1 ORDER BY 2 DESC, 1
"""

_TOP_CONNECTED = """
SELECT {key} AS Artist_id, count(DISTINCT user_id) AS total_music_count
FROM enriched_plays WHERE is_valid AND is_follower
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

_TOP_REVENUE = f"""
SELECT song_id AS Songs_id, CAST(sum({_DURATION}) AS BIGINT) AS total_duration_milliseconds
FROM enriched_plays WHERE is_valid AND (likes = '1' OR end_type = '0')
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

_TOP_UNSUBSCRIBED = f"""
SELECT user_id AS User_id, CAST(sum({_DURATION}) AS BIGINT) AS total_duration_milliseconds
FROM enriched_plays WHERE is_valid AND NOT is_subscribed
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

TOP_STATIONS_SQL = _F + _TOP_STATIONS
TOP_STATIONS_CORRECTED_SQL = _C + _TOP_STATIONS
DURATION_BY_USER_TYPE_SQL = _F + _DURATION_BY_USER_TYPE
DURATION_BY_USER_TYPE_CORRECTED_SQL = _C + _DURATION_BY_USER_TYPE
TOP_CONNECTED_ARTISTS_SQL = _F + _TOP_CONNECTED.format(key="artist_id")
TOP_CONNECTED_ARTISTS_CORRECTED_SQL = _C + _TOP_CONNECTED.format(key="resolved_artist_id")
TOP_REVENUE_SONGS_SQL = _F + _TOP_REVENUE
TOP_REVENUE_SONGS_CORRECTED_SQL = _C + _TOP_REVENUE
TOP_UNSUBSCRIBED_USERS_SQL = _F + _TOP_UNSUBSCRIBED
TOP_UNSUBSCRIBED_USERS_CORRECTED_SQL = _C + _TOP_UNSUBSCRIBED

ALL_RECORDS_EXPORT_SQL = (
    _F
    + """
SELECT user_id AS User_id, song_id AS Songs_id, artist_id AS Artist_id, event_ts AS "Timestamp",
       start_ts AS Start_ts, end_ts AS End_ts, geo_cd AS Geo_cd, station_id AS Station_id,
       end_type AS Song_end_type, likes AS Likes, dislikes AS Dislikes,
       resolved_geo_cd AS modified_Geo_cd, resolved_artist_id AS modified_Artist_id,
       CASE WHEN is_follower THEN '1' ELSE '0' END AS follower,
       CASE WHEN is_subscribed THEN '1' ELSE '0' END AS subscribed,
       CASE WHEN is_valid THEN '1' ELSE '0' END AS isValid
FROM enriched_plays
"""
)

INGEST_COUNTS_SQL = (
    _F
    + """
SELECT 'web' AS source, count(*) FILTER (WHERE source = 'web') AS n_rows FROM plays
UNION ALL SELECT 'mobile', count(*) FILTER (WHERE source = 'mobile') FROM plays
UNION ALL SELECT 'all', count(*) FROM plays
"""
)

INVALID_REASON_COUNTS_SQL = (
    _F
    + """
SELECT source, coalesce(invalid_reason, 'valid') AS reason, count(*) AS n_plays
FROM enriched_plays GROUP BY 1, 2
"""
)

PAIR_PLAY_COUNTS_SQL = (
    _F
    + """
SELECT 'station' AS kind, station_id AS group_key, user_id, count(*) AS music_count, 1 AS capped_count
FROM enriched_plays WHERE is_valid AND likes = '1' GROUP BY 2, 3
UNION ALL
SELECT 'artist', artist_id, user_id, count(*), 1
FROM enriched_plays WHERE is_valid AND is_follower GROUP BY 2, 3
"""
)

MOBILE_LINE_QUARANTINE_SQL = r"""
SELECT file_name, line_no, line, n_fields,
       CASE WHEN n_fields < 11 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason
FROM (SELECT file_name, line_no, line,
             CAST(len(string_split(regexp_replace(line, ',+\z', ''), ',')) AS INTEGER) AS n_fields
      FROM mobile_lines)
WHERE n_fields <> 11
"""

WEB_RECORD_QUARANTINE_SQL = """
SELECT file_name, record_no, station_id, start_time FROM web_records
WHERE coalesce(user_id, '') = '' AND coalesce(song_id, '') = '' AND coalesce(artist_id, '') = ''
"""
