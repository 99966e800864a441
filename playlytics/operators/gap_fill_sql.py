"""Reference SQL (DuckDB dialect) for filling lookup gaps from plays."""

from __future__ import annotations

from playlytics.operators.enriched_plays_sql import ENRICHED_PLAYS_FAITHFUL_CTE as _F

LOOKUP_GAP_FILL_SQL = _F + """,
once AS (
  SELECT DISTINCT source, user_id, song_id, artist_id, event_ts, start_ts, end_ts, geo_cd, station_id, end_type, likes, dislikes
  FROM plays
),
own AS (
  SELECT 'song' AS kind, song_id AS id, artist_id AS v FROM once UNION ALL SELECT 'station', station_id, geo_cd FROM once
),
known AS (SELECT 'song' AS kind, k, v FROM song_cur UNION ALL SELECT 'station', k, v FROM station_cur),
gaps AS (
  SELECT o.* FROM own o LEFT JOIN known n ON n.kind = o.kind AND n.k = o.id
  WHERE o.id <> '' AND o.id NOT LIKE '% %' AND coalesce(n.v, '') IN ('', 'Invalid')
),
votes AS (SELECT kind, id, v, count(*) AS n FROM gaps WHERE v NOT IN ('', 'Invalid') GROUP BY ALL)
SELECT kind, id, v AS value, t.n_votes, n AS n_agree, t.n_filled
FROM votes JOIN (
  SELECT kind, id, count(*) FILTER (WHERE v NOT IN ('', 'Invalid')) AS n_votes, count(*) FILTER (WHERE v = '') AS n_filled
  FROM gaps GROUP BY 1, 2
) t USING (kind, id)
WHERE 2 * n > t.n_votes
"""
