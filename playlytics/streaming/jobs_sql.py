"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

The watermark of an arrival is the greatest start of all earlier arrivals
minus the delay, a running maximum over arrivals; kept plays are those not
below their arrival's watermark.  Because watermarks never decrease and
copies share their start, the first kept copy of a play is the one emitted.
"""

from __future__ import annotations

from playlytics.operators.enriched_plays_sql import ENRICHED_PLAYS_CORRECTED_CTE as _C

_KEPT = """
, src AS ({source}),
  arrivals AS (SELECT arrived_at, max(start_ts) AS m FROM src GROUP BY 1),
  marks AS (SELECT arrived_at,
                   max(m) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay}
                     AS wm
            FROM arrivals),
  kept AS (SELECT src.* FROM src JOIN marks USING (arrived_at) WHERE wm IS NULL OR start_ts >= wm)
"""

_VALID = "SELECT * FROM enriched_plays WHERE is_valid"
_ALL = "SELECT * FROM plays"

STREAM_STATION_HOURLY_PLAYS_SQL = _C + _KEPT.format(source=_VALID, delay=6 * 3_600_000) + """
SELECT make_timestamp((start_ts // 3600000) * 3600000 * 1000) AS window_start, station_id,
       count(*) AS n_plays, count(*) FILTER (WHERE likes = '1') AS n_likes
FROM kept GROUP BY 1, 2
"""

STREAM_DEDUPE_PLAYS_SQL = _C + _KEPT.format(source=_ALL, delay=24 * 3_600_000) + """
SELECT source, f.file_name, f.row_no, user_id, song_id, artist_id, event_ts, start_ts, end_ts, geo_cd,
       station_id, end_type, likes, dislikes
FROM (SELECT source, user_id, song_id, artist_id, event_ts, start_ts, end_ts, geo_cd, station_id, end_type,
             likes, dislikes,
             arg_min({'file_name': file_name, 'row_no': row_no}, {'a': arrived_at, 'f': file_name, 'r': row_no}) AS f
      FROM kept
      GROUP BY source, user_id, song_id, artist_id, event_ts, start_ts, end_ts, geo_cd, station_id, end_type,
               likes, dislikes)
"""

STREAM_LISTENING_SESSIONS_SQL = _C + _KEPT.format(source=_VALID, delay=6 * 3_600_000) + """
, ds AS (SELECT DISTINCT user_id, start_ts FROM kept),
  g AS (SELECT user_id, start_ts,
               CASE WHEN lag(start_ts) OVER (PARTITION BY user_id ORDER BY start_ts) IS NULL
                      OR start_ts - lag(start_ts) OVER (PARTITION BY user_id ORDER BY start_ts) > 1800000
                    THEN start_ts END AS new_start FROM ds),
  s AS (SELECT user_id, start_ts,
               max(new_start) OVER (PARTITION BY user_id ORDER BY start_ts
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
        FROM g)
SELECT k.user_id, make_timestamp(s.session_start * 1000) AS session_start,
       make_timestamp(max(k.start_ts) * 1000) AS last_start, count(*) AS n_plays,
       count(DISTINCT k.song_id) AS n_songs,
       CAST(sum(CASE WHEN k.end_ts > k.start_ts THEN k.end_ts - k.start_ts ELSE 0 END) AS BIGINT) AS total_ms
FROM kept k JOIN s ON s.user_id = k.user_id AND s.start_ts = k.start_ts
GROUP BY k.user_id, s.session_start
"""
