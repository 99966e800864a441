"""Jobs for the conformed and enriched plays, the export and the five reports.

Each job reads a data set folder.  The export and the five reports are written as
headed CSV and returned as the files hold them; the other jobs are lazy.  The
``*_corrected_job`` variants use the corrected profile: one time unit and no
mobile lines lost to a blank last field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import reports
from playlytics.operators.enrich import ENRICHED_COLUMNS
from playlytics.plans.inputs import enriched, plays
from playlytics.plans.workspace import fresh_subdir, new_run_stamp
from playlytics.profile import CORRECTED, FAITHFUL
from playlytics.sources import feeds
from playlytics.sources.feeds import PLAY_COLUMNS
from playlytics.sources.report_csv import read_csv_rows, write_report_csv
from playlytics.sources.tables import read_table


def _written(report: DataFrame, name: str) -> DataFrame:
    """Write a report as headed CSV to ``<name>_<run stamp>`` and return the file's rows."""
    spark = report.sparkSession
    single = name != reports.ALL_RECORDS
    path = write_report_csv(report, fresh_subdir(spark, "reports"), name, new_run_stamp(), single_file=single)
    return read_csv_rows(spark, path, report.schema)


def conform_plays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both raw feeds as one typed play table (faithful profile)."""
    return plays(spark, base_dir, FAITHFUL).select(*PLAY_COLUMNS)


def enrich_plays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conformed play, repaired and flagged (faithful profile)."""
    return enriched(spark, base_dir, FAITHFUL).select(*ENRICHED_COLUMNS)


def enrich_plays_corrected_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conformed play, repaired and flagged, all times in milliseconds."""
    return enriched(spark, base_dir, CORRECTED).select(*ENRICHED_COLUMNS)


def all_records_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export rows: every enriched play under the sixteen export names."""
    return _written(reports.all_records(enriched(spark, base_dir, FAITHFUL)), reports.ALL_RECORDS)


def top_stations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(reports.top_stations(enriched(spark, base_dir, FAITHFUL)), reports.TOP_STATIONS)


def top_stations_corrected_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_stations(enriched(spark, base_dir, CORRECTED))


def duration_by_user_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(reports.duration_by_user_type(enriched(spark, base_dir, FAITHFUL)), reports.DURATION_BY_USER_TYPE)


def duration_by_user_type_corrected_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duration_by_user_type(enriched(spark, base_dir, CORRECTED))


def top_connected_artists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(reports.top_connected_artists(enriched(spark, base_dir, FAITHFUL)), reports.TOP_CONNECTED_ARTISTS)


def top_connected_artists_corrected_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_connected_artists(enriched(spark, base_dir, CORRECTED), by_resolved=True)


def top_revenue_songs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(reports.top_revenue_songs(enriched(spark, base_dir, FAITHFUL)), reports.TOP_REVENUE_SONGS)


def top_revenue_songs_corrected_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_revenue_songs(enriched(spark, base_dir, CORRECTED))


def top_unsubscribed_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(reports.top_unsubscribed_users(enriched(spark, base_dir, FAITHFUL)), reports.TOP_UNSUBSCRIBED_USERS)


def top_unsubscribed_users_corrected_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_unsubscribed_users(enriched(spark, base_dir, CORRECTED))


def ingest_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.ingest_counts(plays(spark, base_dir, FAITHFUL))


def invalid_reason_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.invalid_reason_counts(enriched(spark, base_dir, FAITHFUL))


def pair_play_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.pair_play_counts(enriched(spark, base_dir, FAITHFUL))


def mobile_line_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.mobile_line_quarantine(read_table(spark, base_dir, "mobile_lines"))


def web_record_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.web_record_quarantine(read_table(spark, base_dir, "web_records"))
