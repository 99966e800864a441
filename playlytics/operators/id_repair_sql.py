"""Reference SQL (DuckDB dialect) for the repair of misspelled ids."""

from __future__ import annotations

from playlytics.operators.enriched_plays_sql import ENRICHED_PLAYS_FAITHFUL_CTE as _F

_FOLD = "translate(trim({}, E' \\t\\n\\r'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

MISSPELLED_ID_REPAIRS_SQL = _F + f""",
known AS (
  SELECT 'station' AS kind, k FROM station_cur UNION SELECT 'song', k FROM song_cur
  UNION SELECT 'user', k FROM follow_cur UNION SELECT 'user', k FROM sub_cur
),
given AS (
  SELECT 'user' AS kind, user_id AS id FROM plays UNION ALL SELECT 'song', song_id FROM plays
  UNION ALL SELECT 'station', station_id FROM plays
)
SELECT g.kind, g.id AS given_id, min(k.k) AS repaired_id, g.n AS n_plays
FROM (SELECT kind, id, count(*) AS n FROM given GROUP BY 1, 2) g
JOIN known k ON k.kind = g.kind AND {_FOLD.format('k.k')} = {_FOLD.format('g.id')}
WHERE {_FOLD.format('g.id')} <> '' AND NOT EXISTS (SELECT 1 FROM known e WHERE e.kind = g.kind AND e.k = g.id)
GROUP BY g.kind, g.id, g.n HAVING count(*) = 1
"""
