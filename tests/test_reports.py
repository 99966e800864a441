"""The export, the five reports and the play audits agree with their reference SQL."""

from __future__ import annotations

import pytest

from playlytics.operators import enriched_plays_sql as E
from playlytics.operators import reports_sql as R
from playlytics.plans import report_jobs as J
from playlytics.plans import run_jobs
from playlytics.plans import run_jobs_sql as W
from tests.oracle import DATA_SETS, assert_same

CASES = [
    (J.conform_plays_job, E.CONFORM_PLAYS_SQL, False),
    (J.enrich_plays_job, E.ENRICH_PLAYS_SQL, False),
    (J.enrich_plays_corrected_job, E.ENRICH_PLAYS_CORRECTED_SQL, False),
    (J.all_records_export_job, R.ALL_RECORDS_EXPORT_SQL, False),
    (J.top_stations_job, R.TOP_STATIONS_SQL, True),
    (J.top_stations_corrected_job, R.TOP_STATIONS_CORRECTED_SQL, True),
    (J.duration_by_user_type_job, R.DURATION_BY_USER_TYPE_SQL, True),
    (J.duration_by_user_type_corrected_job, R.DURATION_BY_USER_TYPE_CORRECTED_SQL, True),
    (J.top_connected_artists_job, R.TOP_CONNECTED_ARTISTS_SQL, True),
    (J.top_connected_artists_corrected_job, R.TOP_CONNECTED_ARTISTS_CORRECTED_SQL, True),
    (J.top_revenue_songs_job, R.TOP_REVENUE_SONGS_SQL, True),
    (J.top_revenue_songs_corrected_job, R.TOP_REVENUE_SONGS_CORRECTED_SQL, True),
    (J.top_unsubscribed_users_job, R.TOP_UNSUBSCRIBED_USERS_SQL, True),
    (J.top_unsubscribed_users_corrected_job, R.TOP_UNSUBSCRIBED_USERS_CORRECTED_SQL, True),
    (J.ingest_counts_job, R.INGEST_COUNTS_SQL, False),
    (J.invalid_reason_counts_job, R.INVALID_REASON_COUNTS_SQL, False),
    (J.pair_play_counts_job, R.PAIR_PLAY_COUNTS_SQL, False),
    (J.mobile_line_quarantine_job, R.MOBILE_LINE_QUARANTINE_SQL, False),
    (J.web_record_quarantine_job, R.WEB_RECORD_QUARANTINE_SQL, False),
    (run_jobs.report_suite_job, W.REPORT_SUITE_SQL, False),
    (run_jobs.report_csv_sink_job, W.REPORT_CSV_SINK_SQL, False),
    (run_jobs.daily_play_partitions_job, W.DAILY_PLAY_PARTITIONS_SQL, False),
]


@pytest.mark.parametrize("data_set", sorted(DATA_SETS))
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_set, job, sql, ordered):
    assert_same(job(spark, DATA_SETS[data_set]), DATA_SETS[data_set], sql, ordered)


@pytest.mark.parametrize("name", ["Top10Stations", "MusicDurationByUserType", "Top10ConnectedArtists",
                                  "Top10SongsHavignMaximumRevenue", "Top10UnsubscribedUsers"])
def test_sql_reports_over_the_view_equal_dataframe_reports(spark, name):
    from playlytics.operators import reports
    from playlytics.operators.report_views import report_by_sql
    from playlytics.plans.inputs import enriched
    from playlytics.profile import FAITHFUL

    plays = enriched(spark, DATA_SETS["odd"], FAITHFUL)
    want = [tuple(r) for r in reports.REPORTS[name](plays).collect()]
    assert [tuple(r) for r in report_by_sql(spark, plays, name).collect()] == want
