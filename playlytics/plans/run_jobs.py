"""Jobs that write: report runs, the report CSV round trip and the day-partitioned store.

Each job works in a fresh folder under the session's shared checkpoint folder
and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import reports
from playlytics.operators.enrich import ENRICHED_COLUMNS
from playlytics.plans.batch import report_suite, store_enriched
from playlytics.plans.inputs import enriched
from playlytics.plans.stores import write_daily_partitions
from playlytics.plans.workspace import fresh_subdir, new_run_stamp
from playlytics.profile import CORRECTED, FAITHFUL
from playlytics.sources.report_csv import read_report_csv, write_report_csv


def report_suite_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the export and five reports of one run; one status row per output."""
    result = report_suite(enriched(spark, base_dir, FAITHFUL), fresh_subdir(spark, "report_runs"), new_run_stamp())
    return result.status


def report_csv_sink_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the five reports as headed CSV folders and read them back in file order."""
    base = fresh_subdir(spark, "report_csv")
    plays = store_enriched(enriched(spark, base_dir, FAITHFUL), f"{base}/enriched_plays")
    stamp = new_run_stamp()
    out = None
    for name, build in reports.REPORTS.items():
        path = write_report_csv(build(plays), base, name, stamp)
        back = read_report_csv(spark, path, name)
        out = back if out is None else out.unionByName(back)
    return out


def daily_play_partitions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store corrected enriched plays by play day and return the stored table."""
    stored = write_daily_partitions(
        enriched(spark, base_dir, CORRECTED).select(*ENRICHED_COLUMNS), fresh_subdir(spark, "daily_plays")
    )
    return stored.select(*ENRICHED_COLUMNS, "day")
