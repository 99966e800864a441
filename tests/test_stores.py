"""Keyed lookup snapshots, the day-partitioned store, the report suite and the CSV sink."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playlytics.operators import lookups, reports
from playlytics.operators.enrich import ENRICHED_COLUMNS
from playlytics.plans import report_jobs
from playlytics.plans.inputs import enriched
from playlytics.plans.stores import read_keyed_table, refresh_lookups, write_daily_partitions
from playlytics.profile import CORRECTED
from playlytics.sources.tables import read_table
from tests.oracle import DATA_SETS

BASE = DATA_SETS["odd"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _long_rows(spark):
    return lookups.all_lookup_rows({n: read_table(spark, BASE, n) for n in lookups.LOOKUP_SPECS})


def test_refresh_equals_last_write_and_is_idempotent(spark, scratch_dir):
    rows = _long_rows(spark)
    store = os.path.join(scratch_dir, "keyed")
    first = _rows(refresh_lookups(spark, store, rows))
    assert first == _rows(lookups.keyed_tables(rows))
    # Applying every load a second time changes nothing.
    assert _rows(refresh_lookups(spark, store, rows)) == first


def test_loads_applied_one_by_one_match_all_at_once(spark, scratch_dir):
    rows = _long_rows(spark)
    store = os.path.join(scratch_dir, "keyed")
    max_load = rows.agg(F.max("load_id")).first()[0]
    result = None
    for load in range(1, max_load + 1):
        result = refresh_lookups(spark, store, rows.filter(F.col("load_id") == load))
    assert _rows(result) == _rows(lookups.keyed_tables(rows))


def test_missing_keyed_table_fails_clearly(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="station_geo"):
        read_keyed_table(spark, os.path.join(scratch_dir, "empty"), "station_geo")


def test_daily_partitions_replace_only_present_days(spark, scratch_dir):
    plays = enriched(spark, BASE, CORRECTED).select(*ENRICHED_COLUMNS)
    path = os.path.join(scratch_dir, "daily")
    stored = write_daily_partitions(plays, path)
    assert stored.count() == plays.count()
    one_day = stored.filter(F.col("day").isNotNull()).agg(F.min("day")).first()[0]
    others_before = stored.filter(F.col("day").isNull() | (F.col("day") != F.lit(one_day))).count()
    # Rewrite one day with only its valid plays: that day shrinks, every other day is untouched.
    subset = plays.withColumn("_d", F.date_from_unix_date(F.floor(F.col("start_ts") / 86_400_000).cast("int")))
    subset = subset.filter((F.col("_d") == F.lit(one_day)) & (F.col("start_ts") != 0) & F.col("is_valid")).drop("_d")
    n_subset = subset.count()
    after = write_daily_partitions(subset, path)
    assert after.filter(F.col("day") == F.lit(one_day)).count() == n_subset
    assert after.filter(F.col("day").isNull() | (F.col("day") != F.lit(one_day))).count() == others_before
    first_rows = _rows(after.select("file_name", "row_no", "day"))
    # An identical rerun changes nothing.
    again = write_daily_partitions(subset, path)
    assert _rows(again.select("file_name", "row_no", "day")) == first_rows


def test_top_stations_plan_is_bounded_and_udf_free(spark):
    plan = reports.top_stations(enriched(spark, BASE))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_export_of_odd_plays_reads_back_unchanged(spark):
    odd = os.path.join(os.path.dirname(BASE), "odd")
    written = report_jobs.all_records_export_job(spark, odd)
    assert Counter(map(tuple, written.collect())) == Counter(map(tuple, reports.all_records(enriched(spark, odd)).collect()))


def test_merging_the_same_load_twice_changes_nothing(spark, scratch_dir):
    from playlytics.plans.stores import apply_loads, upsert_with_changes

    rows = _long_rows(spark).filter(F.col("lookup") == "station_geo")
    newest = rows.agg(F.max("load_id")).first()[0]
    store = os.path.join(scratch_dir, "keyed")
    apply_loads(spark, store, "station_geo", rows.filter(F.col("load_id") < newest))
    first = _rows(upsert_with_changes(spark, store, "station_geo", rows.filter(F.col("load_id") == newest)))
    again = _rows(upsert_with_changes(spark, store, "station_geo", rows.filter(F.col("load_id") == newest)))
    assert [r[:5] for r in again] == [r[:5] for r in first]
    assert not any(r[5] in ("insert", "update") for r in again)
    in_load = {r.stored_key for r in rows.filter(F.col("load_id") == newest).select("stored_key").collect()}
    assert all((r[5] == "keep") == (r[1] not in in_load) for r in first)
