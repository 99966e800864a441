"""Reference SQL (DuckDB dialect) for the writing jobs, stated by what they write back."""

from __future__ import annotations

from playlytics.operators import reports_sql as R
from playlytics.operators.enriched_plays_sql import ENRICHED_COLUMN_LIST
from playlytics.operators.enriched_plays_sql import ENRICHED_PLAYS_CORRECTED_CTE as _C


def _ranked(name: str, sql: str) -> str:
    return (
        f"SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY m DESC, k) AS INTEGER) AS rank, "
        f"CAST(k AS VARCHAR) AS report_key, CAST(m AS BIGINT) AS measure FROM ({sql}) AS t(k, m)"
    )


# Each report's rows with their 1-based position in the written file (every
# report is ordered by its measure, descending, then by its key).
REPORT_CSV_SINK_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_ranked(name, sql)})"
    for name, sql in (
        ("Top10Stations", R.TOP_STATIONS_SQL),
        ("MusicDurationByUserType", R.DURATION_BY_USER_TYPE_SQL),
        ("Top10ConnectedArtists", R.TOP_CONNECTED_ARTISTS_SQL),
        ("Top10SongsHavignMaximumRevenue", R.TOP_REVENUE_SONGS_SQL),
        ("Top10UnsubscribedUsers", R.TOP_UNSUBSCRIBED_USERS_SQL),
    )
)

# One status row per output: every output written, with its data row count.
REPORT_SUITE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS output, 'ok' AS status, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in (
        ("MusicDataAllRecords", R.ALL_RECORDS_EXPORT_SQL),
        ("Top10Stations", R.TOP_STATIONS_SQL),
        ("MusicDurationByUserType", R.DURATION_BY_USER_TYPE_SQL),
        ("Top10ConnectedArtists", R.TOP_CONNECTED_ARTISTS_SQL),
        ("Top10UnsubscribedUsers", R.TOP_UNSUBSCRIBED_USERS_SQL),
        ("Top10SongsHavignMaximumRevenue", R.TOP_REVENUE_SONGS_SQL),
    )
)

DAILY_PLAY_PARTITIONS_SQL = _C + f"""
SELECT {ENRICHED_COLUMN_LIST},
       CASE WHEN start_ts = 0 THEN NULL ELSE CAST(make_timestamp(start_ts * 1000) AS DATE) END AS day
FROM enriched_plays
"""
