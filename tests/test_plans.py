"""Physical plans keep to native, bounded operators."""

from __future__ import annotations

import re

import pytest

from pyspark.sql import functions as F

from playlytics.operators import reports
from playlytics.operators.enrich import enrich_plays
from playlytics.operators.lookups import LOOKUP_SPECS, all_lookup_rows
from playlytics.operators.reports import pair_play_counts
from playlytics.plans import analytics_jobs, listener_jobs, report_jobs
from playlytics.plans.inputs import enriched
from playlytics.plans.stores import current_lookups_from_store, refresh_lookups
from playlytics.sources.feeds import PLAY_FIELDS
from playlytics.sources.tables import read_table
from tests.oracle import DATA_SETS

BASE = DATA_SETS["sf0.001"]
FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [reports.top_stations, reports.top_connected_artists, reports.top_revenue_songs, reports.top_unsubscribed_users],
)
def test_top_reports_are_bounded_sorts(spark, report):
    plan = _plan(report(enriched(spark, BASE)))
    assert "TakeOrderedAndProject" in plan
    assert not [f for f in FORBIDDEN if f in plan]


@pytest.mark.parametrize(
    "job",
    [analytics_jobs.top_songs_per_geo_job, analytics_jobs.top_artists_per_station_job,
     analytics_jobs.user_artist_affinity_job],
)
def test_per_group_top_k_limits_before_the_shuffle(spark, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(job(spark, BASE))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") >= 2


def test_every_enrichment_join_splits_a_hot_key(spark, scratch_dir):
    refresh_lookups(spark, f"{scratch_dir}/keyed", all_lookup_rows({name: read_table(spark, BASE, name) for name in LOOKUP_SPECS})).count()
    lookups = current_lookups_from_store(spark, f"{scratch_dir}/keyed")
    # Made-up plays without an artist: two thirds share one user, song and station.
    number = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(0).cast("string")
    fields = [F.lit(7).cast("bigint").alias(c) if c.endswith("_ts") else (number if c.endswith("_id") and c != "artist_id" else F.lit("")).alias(c) for c in PLAY_FIELDS]
    hot = spark.range(0, 60_000, 1, 12).select(F.lit("web").alias("source"), F.lit("f").alias("file_name"), F.col("id").cast("int").alias("row_no"), *fields)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plays = enrich_plays(hot, lookups)
        assert len(plays.collect()) == 60_000
        assert _plan(plays).split("== Initial Plan ==")[0].count("skew=true") == 3
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture()
def shuffled_joins(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_only_plays_without_an_artist_are_shuffled_by_song(spark, shuffled_joins):
    plan = enriched(spark, BASE)._jdf.queryExecution().optimizedPlan().toString()
    song_join = plan[plan.index("Join LeftOuter, (song_id"):]
    assert "Union" in plan[: plan.index(song_join)]


@pytest.mark.parametrize("job", [report_jobs.enrich_plays_job, listener_jobs.subscribed_by_history_job], ids=lambda j: j.__name__)
def test_plays_are_not_sorted_to_meet_songs_and_users(spark, shuffled_joins, job):
    plan = _plan(job(spark, BASE))
    assert "ShuffledHashJoin [user_id" in plan and "ShuffledHashJoin [song_id" in plan
    assert not re.search(r"SortMergeJoin(\(skew=true\))? \[(user|song)_id", plan)


@pytest.mark.parametrize("job", [analytics_jobs.file_arrival_audit_job, listener_jobs.station_hourly_plays_job], ids=lambda j: j.__name__)
def test_plays_judged_alone_are_not_shuffled_by_user(spark, shuffled_joins, job):
    assert "hashpartitioning(user_id" not in _plan(job(spark, BASE))


def test_plays_of_a_heavy_user_are_counted_before_they_meet(spark, shuffled_joins):
    assert "hashpartitioning(kind" in _plan(pair_play_counts(enriched(spark, BASE)))


def test_plays_meet_their_users_without_repeating_given_values(spark):
    plan = enriched(spark, BASE)._jdf.queryExecution().optimizedPlan().toString()
    assert "AS resolved_artist_id" in plan and "resolved_" not in plan[plan.index("Join") :]
