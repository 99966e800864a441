"""Reference SQL (DuckDB dialect) for the royalty shares and statements."""

from __future__ import annotations

from playlytics.operators.enriched_plays_sql import ENRICHED_PLAYS_CORRECTED_CTE as _C

_PAID = (
    _C
    + """, paid AS (
  SELECT *, end_ts - start_ts AS ms FROM enriched_plays WHERE is_valid
  QUALIFY row_number() OVER (PARTITION BY user_id, song_id, start_ts, end_ts ORDER BY arrived_at, source, file_name, row_no) = 1
)
"""
)

LISTENER_CENTRIC_ROYALTIES_SQL = _PAID + """,
users AS (SELECT user_id, sum(ms) AS user_ms FROM paid GROUP BY 1 HAVING sum(ms) > 0)
SELECT resolved_artist_id, count(DISTINCT user_id) AS n_users, CAST(sum(ms) AS BIGINT) AS total_ms,
       coalesce(sum(ms) / nullif((SELECT sum(ms) FROM paid), 0), 0) AS time_share,
       coalesce(sum(ms / user_ms) / nullif((SELECT count(*) FROM users), 0), 0) AS listener_share
FROM paid LEFT JOIN users USING (user_id) GROUP BY 1
"""

ROYALTY_STATEMENTS_SQL = _PAID + """,
by_artist AS (
  SELECT CAST(date_trunc('month', arrived_at) AS DATE) AS statement_month,
         CAST(date_trunc('month', make_timestamp(start_ts * 1000)) AS DATE) AS play_month,
         resolved_artist_id, count(*) AS n_plays, CAST(sum(ms) AS BIGINT) AS total_ms
  FROM paid GROUP BY 1, 2, 3
)
SELECT *, coalesce(total_ms / nullif(sum(total_ms) OVER (PARTITION BY statement_month), 0), 0) AS share FROM by_artist
"""
