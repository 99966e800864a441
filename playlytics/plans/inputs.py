"""Shared inputs of the jobs: conformed and enriched plays of one data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators.enrich import enrich_plays, judge_plays
from playlytics.operators.lookups import CurrentLookups
from playlytics.plans.workspace import fresh_subdir
from playlytics.profile import CORRECTED, FAITHFUL, Profile
from playlytics.sources.feeds import conform_plays
from playlytics.sources.tables import FEED_TABLES, LOOKUP_TABLES, read_table


def plays(spark: SparkSession, base_dir: str, profile: Profile = FAITHFUL) -> DataFrame:
    """Conformed plays of both stored feeds (with ``arrived_at``)."""
    return conform_plays(*(read_table(spark, base_dir, name) for name in FEED_TABLES), profile)


def current_lookups(spark: SparkSession, base_dir: str) -> CurrentLookups:
    """The current lookups as stored tables of one row per key.

    Stored, because adaptive execution splits a hot key of the plays only when the
    other side of the join is a plain scan and not an aggregation.
    """
    reduced = CurrentLookups.from_loads(*(read_table(spark, base_dir, name) for name in LOOKUP_TABLES))
    return reduced.stored(fresh_subdir(spark, "current_lookups"))


def enriched(spark: SparkSession, base_dir: str, profile: Profile = FAITHFUL) -> DataFrame:
    """Enriched plays of both stored feeds against the current lookups (with ``arrived_at``)."""
    return enrich_plays(plays(spark, base_dir, profile), current_lookups(spark, base_dir), profile)


def enriched_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched(spark, base_dir, CORRECTED)


def judged(spark: SparkSession, base_dir: str, profile: Profile = FAITHFUL) -> DataFrame:
    """As ``enriched``, without ``is_follower`` and ``is_subscribed``: plays need not meet their users' entries."""
    return judge_plays(plays(spark, base_dir, profile), current_lookups(spark, base_dir))
