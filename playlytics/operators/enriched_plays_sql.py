"""Reference SQL (DuckDB dialect) for conformed and enriched plays.

These statements restate, in plain SQL over the stored tables registered as
views under their own names, what the DataFrame jobs compute.  The test suite
runs them with DuckDB and compares.  ``{MOBILE_SCALE}`` is 1 for the faithful
profile and 1000 for the corrected one; ``{KEEP_RAW_11}`` also keeps mobile
lines with eleven fields counting trailing empty ones.
"""

from __future__ import annotations

_CONFORMED_TEMPLATE = r"""
web AS (
  SELECT 'web' AS source, file_name, CAST(record_no AS INTEGER) AS row_no, arrived_at,
         coalesce(user_id, '') AS user_id, coalesce(song_id, '') AS song_id,
         coalesce(artist_id, '') AS artist_id,
         CASE WHEN coalesce(event_time, '') = '' THEN 0
              ELSE epoch_ms(strptime(event_time, '%Y-%m-%d %H:%M:%S')) END AS event_ts,
         CASE WHEN coalesce(start_time, '') = '' THEN 0
              ELSE epoch_ms(strptime(start_time, '%Y-%m-%d %H:%M:%S')) END AS start_ts,
         CASE WHEN coalesce(end_time, '') = '' THEN 0
              ELSE epoch_ms(strptime(end_time, '%Y-%m-%d %H:%M:%S')) END AS end_ts,
         coalesce(geo_cd, '') AS geo_cd, coalesce(station_id, '') AS station_id,
         coalesce(song_end_type, '') AS end_type,
         CASE WHEN coalesce(likes, '') = '' THEN '0' ELSE likes END AS likes,
         CASE WHEN coalesce(dislikes, '') = '' THEN '0' ELSE dislikes END AS dislikes
  FROM web_records
  WHERE NOT (coalesce(user_id, '') = '' AND coalesce(song_id, '') = '' AND coalesce(artist_id, '') = '')
),
mobile_split AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS row_no, arrived_at,
         string_split(line, ',') AS f,
         len(string_split(regexp_replace(line, ',+\z', ''), ',')) AS n_stripped
  FROM mobile_lines
),
mobile AS (
  SELECT 'mobile' AS source, file_name, row_no, arrived_at,
         f[1] AS user_id, f[2] AS song_id, f[3] AS artist_id,
         (CASE WHEN f[4] = '' THEN 0 ELSE CAST(f[4] AS BIGINT) END) * {MOBILE_SCALE} AS event_ts,
         (CASE WHEN f[5] = '' THEN 0 ELSE CAST(f[5] AS BIGINT) END) * {MOBILE_SCALE} AS start_ts,
         (CASE WHEN f[6] = '' THEN 0 ELSE CAST(f[6] AS BIGINT) END) * {MOBILE_SCALE} AS end_ts,
         f[7] AS geo_cd, f[8] AS station_id, f[9] AS end_type,
         CASE WHEN f[10] = '' THEN '0' ELSE f[10] END AS likes,
         CASE WHEN f[11] = '' THEN '0' ELSE f[11] END AS dislikes
  FROM mobile_split
  WHERE n_stripped = 11 {KEEP_RAW_11}
),
plays AS (SELECT * FROM web UNION ALL SELECT * FROM mobile)
"""

_LOOKUPS = r"""
station_cur AS (
  SELECT split_part(station_id, ' ', 1) AS k,
         arg_max(geo_cd, {'s': station_id, 'l': load_id, 'n': line_no}) AS v
  FROM station_geo GROUP BY 1
),
song_cur AS (
  SELECT split_part(song_id, ' ', 1) AS k,
         arg_max(artist_id, {'s': song_id, 'l': load_id, 'n': line_no}) AS v
  FROM song_artist GROUP BY 1
),
follow_cur AS (
  SELECT k, CASE WHEN regexp_replace(v, '&+\z', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(v, '&+\z', ''), '&') END AS follows
  FROM (SELECT split_part(user_id, ' ', 1) AS k,
               arg_max(artist_ids, {'s': user_id, 'l': load_id, 'n': line_no}) AS v
        FROM user_artists GROUP BY 1)
),
sub_cur AS (
  SELECT split_part(user_id, ' ', 1) AS k,
         arg_max({'a': coalesce(sub_start, 0), 'b': coalesce(sub_end, 0)},
                 {'s': user_id, 'l': load_id, 'n': line_no}) AS v
  FROM subscriptions GROUP BY 1
)
"""

_ENRICHED = r"""
resolved AS (
  SELECT p.*,
         CASE WHEN p.geo_cd <> '' THEN p.geo_cd ELSE coalesce(sc.v, 'Invalid') END AS resolved_geo_cd,
         CASE WHEN p.artist_id <> '' THEN p.artist_id ELSE coalesce(so.v, 'Invalid') END AS resolved_artist_id,
         fc.follows, su.v.a * {SUB_SCALE} AS sub_lo, su.v.b * {SUB_SCALE} AS sub_hi
  FROM plays p
  LEFT JOIN station_cur sc ON sc.k = p.station_id
  LEFT JOIN song_cur so ON so.k = p.song_id
  LEFT JOIN follow_cur fc ON fc.k = p.user_id
  LEFT JOIN sub_cur su ON su.k = p.user_id
),
enriched AS (
  SELECT source, file_name, row_no, arrived_at, user_id, song_id, artist_id, event_ts, start_ts, end_ts,
         geo_cd, station_id, end_type, likes, dislikes, resolved_geo_cd, resolved_artist_id,
         coalesce(list_contains(follows, resolved_artist_id), false) AS is_follower,
         coalesce(NOT (sub_lo = 0 AND sub_hi = 0) AND sub_lo <= start_ts AND start_ts <= sub_hi, false)
           AS is_subscribed,
         CASE WHEN user_id = '' THEN 'user'
              WHEN song_id = '' THEN 'song'
              WHEN resolved_artist_id = 'Invalid' THEN 'artist'
              WHEN resolved_geo_cd = 'Invalid' THEN 'geo'
              WHEN event_ts = 0 THEN 'event_time'
              WHEN start_ts = 0 THEN 'start_time'
              WHEN end_ts < start_ts THEN 'end_before_start' END AS invalid_reason
  FROM resolved
),
enriched_plays AS (SELECT *, invalid_reason IS NULL AS is_valid FROM enriched)
"""

# WITH-clause defining ``plays`` (conformed) and ``enriched_plays``, faithful profile.
ENRICHED_PLAYS_FAITHFUL_CTE = "WITH " + ",".join(
    (
        _CONFORMED_TEMPLATE.replace("{MOBILE_SCALE}", "1").replace("{KEEP_RAW_11}", ""),
        _LOOKUPS,
        _ENRICHED.replace("{SUB_SCALE}", "1"),
    )
)

# The same for the corrected profile: all times in milliseconds, blank last field kept.
ENRICHED_PLAYS_CORRECTED_CTE = "WITH " + ",".join(
    (
        _CONFORMED_TEMPLATE.replace("{MOBILE_SCALE}", "1000").replace("{KEEP_RAW_11}", "OR len(f) = 11"),
        _LOOKUPS,
        _ENRICHED.replace("{SUB_SCALE}", "1000"),
    )
)

PLAY_COLUMN_LIST = (
    "source, file_name, row_no, user_id, song_id, artist_id, event_ts, start_ts, end_ts, "
    "geo_cd, station_id, end_type, likes, dislikes"
)
ENRICHED_COLUMN_LIST = (
    PLAY_COLUMN_LIST + ", resolved_geo_cd, resolved_artist_id, is_follower, is_subscribed, is_valid, invalid_reason"
)

CONFORM_PLAYS_SQL = ENRICHED_PLAYS_FAITHFUL_CTE + f"SELECT {PLAY_COLUMN_LIST} FROM plays"
ENRICH_PLAYS_SQL = ENRICHED_PLAYS_FAITHFUL_CTE + f"SELECT {ENRICHED_COLUMN_LIST} FROM enriched_plays"
ENRICH_PLAYS_CORRECTED_SQL = ENRICHED_PLAYS_CORRECTED_CTE + f"SELECT {ENRICHED_COLUMN_LIST} FROM enriched_plays"
