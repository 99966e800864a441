"""Reference SQL (DuckDB dialect) for the listening analyses, rankings and lookup audits.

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

_D = "CASE WHEN end_ts > start_ts THEN end_ts - start_ts ELSE 0 END"
_DAY = "CAST(make_timestamp(start_ts * 1000) AS DATE)"
_V = "(SELECT * FROM enriched_plays WHERE is_valid)"

DAILY_STATION_REACH_SQL = _C + f"""
SELECT {_DAY} AS day, station_id, count(DISTINCT user_id) AS n_users
FROM {_V} WHERE likes = '1' GROUP BY 1, 2
"""

LISTENING_TIME_BY_GEO_SQL = _C + f"""
SELECT resolved_geo_cd, count(*) AS n_plays, count(DISTINCT user_id) AS n_users,
       CAST(sum({_D}) AS BIGINT) AS total_ms
FROM {_V} GROUP BY 1
"""

LISTENING_TIME_BY_HOUR_SQL = _C + f"""
SELECT source, CAST((start_ts // 3600000) % 24 AS INTEGER) AS hour, count(*) AS n_plays,
       CAST(sum({_D}) AS BIGINT) AS total_ms
FROM {_V} GROUP BY 1, 2
"""

USER_LISTENING_SUMMARY_SQL = _C + f"""
SELECT user_id, count(*) AS n_plays, count(DISTINCT song_id) AS n_songs,
       count(DISTINCT resolved_artist_id) AS n_artists,
       count(*) FILTER (WHERE likes = '1') AS n_liked, CAST(sum({_D}) AS BIGINT) AS total_ms,
       make_timestamp(min(start_ts) * 1000) AS first_start, make_timestamp(max(start_ts) * 1000) AS last_start,
       count(*) FILTER (WHERE is_subscribed) AS n_subscribed
FROM {_V} GROUP BY 1
"""

SONG_ENGAGEMENT_STATS_SQL = _C + f"""
SELECT song_id, count(*) AS n_plays, count(*) FILTER (WHERE likes = '1') AS n_likes,
       count(*) FILTER (WHERE dislikes = '1') AS n_dislikes,
       count(*) FILTER (WHERE end_type = '0') AS n_end_type_0,
       (count(*) FILTER (WHERE likes = '1')) / count(*) AS like_share
FROM {_V} GROUP BY 1
"""

ARTIST_ROYALTY_TIME_SQL = _C + f"""
, a AS (SELECT resolved_artist_id, count(*) AS n_plays, count(DISTINCT user_id) AS n_users,
               CAST(sum({_D}) AS BIGINT) AS total_ms FROM {_V} GROUP BY 1)
SELECT *, CASE WHEN (SELECT sum(total_ms) FROM a) = 0 THEN 0.0
               ELSE total_ms / (SELECT sum(total_ms) FROM a) END AS share
FROM a
"""

FOLLOWER_SHARE_BY_ARTIST_SQL = _C + f"""
SELECT resolved_artist_id, count(*) AS n_plays, count(*) FILTER (WHERE is_follower) AS n_follower_plays,
       (count(*) FILTER (WHERE is_follower)) / count(*) AS follower_share,
       count(DISTINCT user_id) FILTER (WHERE is_follower) AS n_followers_playing
FROM {_V} GROUP BY 1
"""

LIKE_DISLIKE_CONFLICTS_SQL = _C + f"""
SELECT song_id, count(*) FILTER (WHERE likes = '1' AND dislikes = '1') AS n_conflicts, count(*) AS n_plays
FROM {_V} GROUP BY 1 HAVING n_conflicts > 0
"""

END_TYPE_MIX_BY_SONG_SQL = _C + f"""
SELECT song_id, end_type, count(*) AS n_plays,
       count(*) / sum(count(*)) OVER (PARTITION BY song_id) AS share
FROM {_V} GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = _C + f"""
SELECT {_DAY} AS day, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (WHERE is_subscribed) AS n_subscribed_users,
       count(*) AS n_plays, CAST(sum({_D}) AS BIGINT) AS total_ms
FROM {_V} GROUP BY 1
"""

MIXED_USER_TYPE_USERS_SQL = _C + f"""
SELECT user_id, CAST(sum(CASE WHEN is_subscribed THEN {_D} ELSE 0 END) AS BIGINT) AS subscribed_ms,
       CAST(sum(CASE WHEN NOT is_subscribed THEN {_D} ELSE 0 END) AS BIGINT) AS unsubscribed_ms,
       count(*) AS n_plays
FROM {_V} GROUP BY 1
HAVING count(*) FILTER (WHERE is_subscribed) > 0 AND count(*) FILTER (WHERE NOT is_subscribed) > 0
"""

STATION_PLAY_SHARE_SQL = _F + """
SELECT station_id, count(*) AS n_plays, count(*) / sum(count(*)) OVER () AS share FROM plays GROUP BY 1
"""

SUBSCRIBED_SHARE_BY_DAY_SQL = _C + f"""
SELECT day, s AS subscribed_ms, u AS unsubscribed_ms,
       CASE WHEN s + u = 0 THEN NULL ELSE s / (s + u) END AS subscribed_share
FROM (SELECT {_DAY} AS day,
             CAST(sum(CASE WHEN is_subscribed THEN {_D} ELSE 0 END) AS BIGINT) AS s,
             CAST(sum(CASE WHEN NOT is_subscribed THEN {_D} ELSE 0 END) AS BIGINT) AS u
      FROM {_V} GROUP BY 1)
"""

LAPSED_SUBSCRIBER_LISTENING_SQL = _C + f"""
SELECT p.user_id, s.v.b * 1000 AS sub_end_ms, count(*) AS n_lapsed_plays, CAST(sum({_D}) AS BIGINT) AS lapsed_ms,
       make_timestamp(max(start_ts) * 1000) AS last_start
FROM {_V} p JOIN sub_cur s ON s.k = p.user_id
WHERE NOT (s.v.a = 0 AND s.v.b = 0) AND s.v.b > 0 AND p.start_ts > s.v.b * 1000
GROUP BY 1, 2
"""

UNKNOWN_REFERENCE_IDS_SQL = _F + """
SELECT 'station' AS kind, station_id AS id, count(*) AS n_plays FROM plays
WHERE station_id <> '' AND station_id NOT IN (SELECT k FROM station_cur) GROUP BY 2
UNION ALL
SELECT 'song', song_id, count(*) FROM plays
WHERE song_id <> '' AND song_id NOT IN (SELECT k FROM song_cur) GROUP BY 2
UNION ALL
SELECT 'user', user_id, count(*) FROM plays
WHERE user_id <> '' AND user_id NOT IN (SELECT k FROM follow_cur) AND user_id NOT IN (SELECT k FROM sub_cur)
GROUP BY 2
"""

UNPLAYED_CATALOG_SONGS_SQL = _F + """
SELECT k AS song_id, v AS artist_id FROM song_cur WHERE k NOT IN (SELECT song_id FROM plays)
"""

STATION_GEO_DISAGREEMENT_SQL = _F + """
SELECT p.station_id, s.v AS lookup_geo_cd, count(*) AS n_plays,
       count(*) FILTER (WHERE p.geo_cd <> s.v) AS n_differ,
       (count(*) FILTER (WHERE p.geo_cd <> s.v)) / count(*) AS differ_share
FROM plays p JOIN station_cur s ON s.k = p.station_id
WHERE p.geo_cd <> '' GROUP BY 1, 2
"""

ARTIST_FOLLOWER_COUNTS_SQL = _F + """
, fol AS (SELECT DISTINCT k AS user_id, unnest(follows) AS artist_id FROM follow_cur),
  f AS (SELECT artist_id, count(DISTINCT user_id) AS n_followers FROM fol WHERE artist_id <> '' GROUP BY 1),
  p AS (SELECT resolved_artist_id AS artist_id, count(DISTINCT user_id) AS n
        FROM enriched_plays WHERE is_valid AND is_follower GROUP BY 1)
SELECT f.artist_id, f.n_followers, coalesce(p.n, 0) AS n_followers_playing
FROM f LEFT JOIN p USING (artist_id)
"""

TOP_SONGS_PER_GEO_SQL = _C + f"""
SELECT resolved_geo_cd, CAST(rank AS INTEGER) AS rank, song_id, n_plays FROM (
  SELECT resolved_geo_cd, song_id, count(*) AS n_plays,
         row_number() OVER (PARTITION BY resolved_geo_cd ORDER BY count(*) DESC, song_id) AS rank
  FROM {_V} GROUP BY 1, 2) WHERE rank <= 5
"""

TOP_ARTISTS_PER_STATION_SQL = _C + f"""
SELECT station_id, CAST(rank AS INTEGER) AS rank, resolved_artist_id, n_users FROM (
  SELECT station_id, resolved_artist_id, count(DISTINCT user_id) AS n_users,
         row_number() OVER (PARTITION BY station_id ORDER BY count(DISTINCT user_id) DESC, resolved_artist_id) AS rank
  FROM {_V} GROUP BY 1, 2) WHERE rank <= 3
"""

USER_ARTIST_AFFINITY_SQL = _C + f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, resolved_artist_id, total_ms, n_plays FROM (
  SELECT user_id, resolved_artist_id, CAST(sum({_D}) AS BIGINT) AS total_ms, count(*) AS n_plays,
         row_number() OVER (PARTITION BY user_id ORDER BY sum({_D}) DESC, count(*) DESC, resolved_artist_id) AS rank
  FROM {_V} GROUP BY 1, 2) WHERE rank <= 3
"""

USER_LISTENING_PERCENTILES_SQL = _C + f"""
, t AS (SELECT user_id, CAST(sum({_D}) AS BIGINT) AS total_ms FROM {_V} GROUP BY 1),
  r AS (SELECT user_id, total_ms, rank() OVER (ORDER BY total_ms) AS rank_asc,
               count(*) OVER () AS n FROM t)
SELECT user_id, total_ms, rank_asc,
       CASE WHEN n <= 1 THEN 0.0 ELSE (rank_asc - 1) / (n - 1) END AS pct_rank,
       CAST(least(floor(CASE WHEN n <= 1 THEN 0.0 ELSE (rank_asc - 1) / (n - 1) END * 10) + 1, 10) AS INTEGER)
         AS decile
FROM r
"""

RETENTION_COHORTS_SQL = _C + f"""
, uw AS (SELECT DISTINCT user_id, date_trunc('week', {_DAY}) AS week FROM {_V}),
  c AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM uw),
  o AS (SELECT CAST(cohort_week AS DATE) AS cohort_week,
               CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS week_offset, count(*) AS n_users
        FROM c GROUP BY 1, 2)
SELECT cohort_week, week_offset, n_users,
       max(CASE WHEN week_offset = 0 THEN n_users END) OVER (PARTITION BY cohort_week) AS cohort_size
FROM o
"""

LISTENING_SESSIONS_SQL = _C + f"""
, v AS (SELECT user_id, song_id, start_ts, end_ts FROM {_V}),
  ds AS (SELECT DISTINCT user_id, start_ts FROM v),
  g AS (SELECT user_id, start_ts,
               CASE WHEN lag(start_ts) OVER (PARTITION BY user_id ORDER BY start_ts) IS NULL
                      OR start_ts - lag(start_ts) OVER (PARTITION BY user_id ORDER BY start_ts) > 1800000
                    THEN start_ts END AS new_start FROM ds),
  s AS (SELECT user_id, start_ts,
               max(new_start) OVER (PARTITION BY user_id ORDER BY start_ts
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
        FROM g)
SELECT v.user_id, make_timestamp(s.session_start * 1000) AS session_start,
       make_timestamp(max(v.start_ts) * 1000) AS last_start, count(*) AS n_plays,
       count(DISTINCT v.song_id) AS n_songs, CAST(sum({_D.replace("end_ts", "v.end_ts").replace("start_ts", "v.start_ts")}) AS BIGINT) AS total_ms
FROM v JOIN s ON s.user_id = v.user_id AND s.start_ts = v.start_ts
GROUP BY v.user_id, s.session_start
"""

DUPLICATE_PLAYS_SQL = _F + """
SELECT source, user_id, song_id, start_ts, end_ts, station_id, count(*) AS n_copies,
       count(DISTINCT file_name) AS n_files
FROM plays
GROUP BY source, user_id, song_id, artist_id, event_ts, start_ts, end_ts, geo_cd, station_id, end_type, likes, dislikes
HAVING count(*) >= 2
"""

DEDUPE_PLAYS_SQL = _F + """
SELECT source, f.file_name, f.row_no, user_id, song_id, artist_id, event_ts, start_ts, end_ts, geo_cd,
       station_id, end_type, likes, dislikes, n_copies
FROM (SELECT source, user_id, song_id, artist_id, event_ts, start_ts, end_ts, geo_cd, station_id, end_type,
             likes, dislikes, count(*) AS n_copies,
             arg_min({'file_name': file_name, 'row_no': row_no},
                     {'a': arrived_at, 'f': file_name, 'r': row_no}) AS f
      FROM plays
      GROUP BY source, user_id, song_id, artist_id, event_ts, start_ts, end_ts, geo_cd, station_id, end_type,
               likes, dislikes)
"""

FILE_ARRIVAL_AUDIT_SQL = _F + """
, recv AS (SELECT file_name, 'web' AS source, min(arrived_at) AS arrived_at, count(*) AS n_rows
           FROM web_records GROUP BY 1
           UNION ALL
           SELECT file_name, 'mobile', min(arrived_at), count(*) FROM mobile_lines GROUP BY 1),
  k AS (SELECT source, file_name, count(*) AS n_kept, count(*) FILTER (WHERE is_valid) AS n_valid,
               count(*) FILTER (WHERE st > 0 AND epoch(arrived_at) - st > 21600) AS n_late
        FROM (SELECT *, CASE WHEN source = 'web' THEN start_ts // 1000 ELSE start_ts END AS st
              FROM enriched_plays) GROUP BY 1, 2)
SELECT r.file_name, r.source, r.arrived_at, r.n_rows, coalesce(k.n_kept, 0) AS n_kept,
       r.n_rows - coalesce(k.n_kept, 0) AS n_dropped, coalesce(k.n_valid, 0) AS n_valid,
       coalesce(k.n_late, 0) AS n_late
FROM recv r LEFT JOIN k ON k.source = r.source AND k.file_name = r.file_name
"""

_LOOKUP_LONG = """
WITH rows AS (
  SELECT 'station_geo' AS lookup, station_id AS stored_key, geo_cd AS value, NULL::VARCHAR AS value2,
         load_id, line_no FROM station_geo
  UNION ALL SELECT 'song_artist', song_id, artist_id, NULL, load_id, line_no FROM song_artist
  UNION ALL SELECT 'user_artists', user_id, artist_ids, NULL, load_id, line_no FROM user_artists
  UNION ALL SELECT 'subscriptions', user_id, coalesce(CAST(sub_start AS VARCHAR), ''),
                   coalesce(CAST(sub_end AS VARCHAR), ''), load_id, line_no FROM subscriptions
)
"""

LOOKUP_CURRENT_SQL = _LOOKUP_LONG + """
SELECT lookup, split_part(stored_key, ' ', 1) AS lookup_key,
       arg_max(value, {'s': stored_key, 'l': load_id, 'n': line_no}) AS value
FROM rows WHERE lookup <> 'subscriptions' GROUP BY 1, 2
"""

SUBSCRIPTION_CURRENT_SQL = """
SELECT split_part(user_id, ' ', 1) AS user_id,
       arg_max(coalesce(sub_start, 0), {'s': user_id, 'l': load_id, 'n': line_no}) AS sub_start,
       arg_max(coalesce(sub_end, 0), {'s': user_id, 'l': load_id, 'n': line_no}) AS sub_end
FROM subscriptions GROUP BY 1
"""

LOOKUP_KEY_COLLISIONS_SQL = _LOOKUP_LONG + """
SELECT lookup, split_part(stored_key, ' ', 1) AS lookup_key, count(DISTINCT stored_key) AS n_stored_keys,
       max(stored_key) AS winner
FROM rows GROUP BY 1, 2 HAVING count(DISTINCT stored_key) >= 2
"""

LOOKUP_CHANGE_HISTORY_SQL = """
WITH rows AS (
  SELECT 'station_geo' AS lookup, station_id AS stored_key, geo_cd AS v, load_id FROM station_geo
  UNION ALL SELECT 'song_artist', song_id, artist_id, load_id FROM song_artist
  UNION ALL SELECT 'user_artists', user_id, artist_ids, load_id FROM user_artists
  UNION ALL SELECT 'subscriptions', user_id,
                   coalesce(CAST(sub_start AS VARCHAR), 'null') || '|' || coalesce(CAST(sub_end AS VARCHAR), 'null'),
                   load_id FROM subscriptions
)
SELECT lookup, stored_key, count(*) AS n_lines, count(DISTINCT load_id) AS n_loads, count(DISTINCT v) AS n_values,
       min(load_id) AS first_load_id, max(load_id) AS last_load_id
FROM rows GROUP BY 1, 2
"""

SUBSCRIPTION_ANOMALIES_SQL = f"""
SELECT * FROM (
  SELECT user_id, sub_start, sub_end,
         CASE WHEN sub_start = 0 AND sub_end = 0 THEN 'none' WHEN sub_start = 0 THEN 'no_start'
              WHEN sub_end = 0 THEN 'no_end' WHEN sub_end < sub_start THEN 'reversed' END AS kind
  FROM ({SUBSCRIPTION_CURRENT_SQL})) WHERE kind IS NOT NULL
"""

_KEYED = """
SELECT lookup, stored_key, arg_max(value, {{'l': load_id, 'n': line_no}}) AS value,
       arg_max(value2, {{'l': load_id, 'n': line_no}}) AS value2, max(load_id) AS last_load_id
FROM rows WHERE load_id <= {max_load} GROUP BY 1, 2
"""

LOOKUP_KEYED_TABLES_SQL = _LOOKUP_LONG + _KEYED.format(max_load="9223372036854775807")
LOOKUP_AS_OF_LOAD_SQL = _LOOKUP_LONG + _KEYED.format(max_load="3")

LOOKUP_UPSERT_SQL = _LOOKUP_LONG + """
, newest AS (SELECT lookup, max(load_id) AS nl FROM rows GROUP BY 1),
  t AS (SELECT r.*, r.load_id = n.nl AS is_new FROM rows r JOIN newest n USING (lookup)),
  m AS (SELECT lookup, stored_key,
               arg_max({'v': value, 'v2': value2, 'l': load_id}, {'l': load_id, 'n': line_no}) AS after,
               arg_max({'v': value, 'v2': value2, 'l': load_id}, {'l': load_id, 'n': line_no})
                 FILTER (WHERE NOT is_new) AS before,
               bool_or(is_new) AS in_newest
        FROM t GROUP BY 1, 2)
SELECT lookup, stored_key, after.v AS value, after.v2 AS value2, after.l AS load_id,
       CASE WHEN NOT in_newest THEN 'keep' WHEN before IS NULL THEN 'insert'
            WHEN before.v = after.v AND before.v2 IS NOT DISTINCT FROM after.v2 THEN 'same'
            ELSE 'update' END AS change
FROM m
"""

ARTIST_CO_LISTENING_SQL = _C + f"""
, ua AS (SELECT DISTINCT user_id, resolved_artist_id AS a FROM {_V})
SELECT x.a AS artist_a, y.a AS artist_b, count(*) AS n_users
FROM ua x JOIN ua y ON x.user_id = y.user_id AND x.a < y.a
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 100
"""

SIMILAR_ARTISTS_SQL = _C + f"""
, ua AS (SELECT DISTINCT user_id, resolved_artist_id AS a FROM {_V}),
  sz AS (SELECT a, count(*) AS n FROM ua GROUP BY 1 HAVING count(*) >= 5),
  e AS (SELECT ua.* FROM ua JOIN sz USING (a)),
  p AS (SELECT x.a AS a, y.a AS b, count(*) AS inter FROM e x JOIN e y ON x.user_id = y.user_id AND x.a <> y.a
        GROUP BY 1, 2),
  s AS (SELECT p.a, p.b, p.inter / (sa.n + sb.n - p.inter) AS similarity
        FROM p JOIN sz sa ON sa.a = p.a JOIN sz sb ON sb.a = p.b)
SELECT a AS artist_id, CAST(rank AS INTEGER) AS rank, b AS similar_artist_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rank FROM s) WHERE rank <= 5
"""

APPROX_STATION_REACH_EXACT_SQL = _F + f"""
SELECT station_id, count(DISTINCT user_id) AS n_users FROM {_V} WHERE likes = '1' GROUP BY 1
"""

APPROX_DAILY_ACTIVE_USERS_EXACT_SQL = _C + f"""
SELECT {_DAY} AS day, count(DISTINCT user_id) AS n_users FROM {_V} GROUP BY 1
"""

SONG_DURATIONS_SQL = _C + f"""
SELECT song_id, {_D} AS duration FROM {_V}
"""

USER_TOTALS_SQL = _C + f"""
SELECT user_id, CAST(sum({_D}) AS BIGINT) AS total_ms FROM {_V} GROUP BY 1
"""
