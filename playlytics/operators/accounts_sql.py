"""Reference SQL (DuckDB dialect) for shared accounts and past subscriptions."""

from __future__ import annotations

from playlytics.operators.enriched_plays_sql import ENRICHED_PLAYS_CORRECTED_CTE as _C

SHARED_ACCOUNT_SIGNALS_SQL = _C + """,
p AS (SELECT DISTINCT user_id, song_id, start_ts, end_ts FROM enriched_plays WHERE is_valid AND end_ts > start_ts),
changes AS (
  SELECT user_id, ts, sum(d) AS d
  FROM (SELECT user_id, start_ts AS ts, 1 AS d FROM p UNION ALL SELECT user_id, end_ts, -1 FROM p) GROUP BY 1, 2
),
levels AS (
  SELECT user_id, ts, sum(d) OVER w AS n, lead(ts) OVER w AS until FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, CAST(max(n) AS BIGINT) AS max_plays,
       make_timestamp(arg_min(ts, {'a': -n, 'b': ts}) * 1000) AS first_peak,
       CAST(sum(until - ts) FILTER (WHERE n >= 2) AS BIGINT) AS overlap_ms,
       (SELECT count(*) FROM p WHERE p.user_id = levels.user_id) AS n_plays
FROM levels GROUP BY user_id HAVING max(n) >= 2
"""

SUBSCRIBED_BY_HISTORY_SQL = _C + """
SELECT source, file_name, row_no, user_id, start_ts, is_valid, is_subscribed,
       EXISTS (SELECT 1 FROM subscriptions s
               WHERE split_part(s.user_id, ' ', 1) = e.user_id
                 AND NOT (coalesce(sub_start, 0) = 0 AND coalesce(sub_end, 0) = 0)
                 AND coalesce(sub_start, 0) * 1000 <= e.start_ts AND e.start_ts <= coalesce(sub_end, 0) * 1000) AS was_subscribed
FROM enriched_plays e
"""
