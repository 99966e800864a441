"""Reference SQL (DuckDB dialect) for the hourly station counts and the lift of artist pairs."""

from __future__ import annotations

from playlytics.operators.enriched_plays_sql import ENRICHED_PLAYS_CORRECTED_CTE as _C

STATION_HOURLY_PLAYS_SQL = _C + """,
v AS (SELECT * FROM enriched_plays WHERE is_valid),
newest AS (SELECT arrived_at, max(start_ts) AS ts FROM v GROUP BY 1),
marked AS (
  SELECT v.*, coalesce(start_ts < (SELECT max(ts) FROM newest n WHERE n.arrived_at < v.arrived_at) - 21600000, false) AS late FROM v
)
SELECT make_timestamp(start_ts // 3600000 * 3600000000) AS window_start, station_id, count(*) AS n_plays,
       count(*) FILTER (WHERE likes = '1') AS n_likes, count(*) FILTER (WHERE late) AS n_late_plays,
       count(*) FILTER (WHERE late AND likes = '1') AS n_late_likes
FROM marked GROUP BY 1, 2
"""

ARTIST_PAIR_LIFT_SQL = _C + """,
p AS (SELECT DISTINCT user_id, resolved_artist_id AS a FROM enriched_plays WHERE is_valid),
sizes AS (SELECT a, count(*) AS n FROM p GROUP BY 1),
shared AS (
  SELECT x.a AS artist_a, y.a AS artist_b, count(*) AS n_users
  FROM p x JOIN p y ON x.user_id = y.user_id AND x.a < y.a GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT artist_a, artist_b, n_users, s.n AS n_users_a, t.n AS n_users_b,
       n_users * (SELECT count(DISTINCT user_id) FROM p) / (s.n * t.n) AS lift
FROM shared JOIN sizes s ON s.a = artist_a JOIN sizes t ON t.a = artist_b
"""
