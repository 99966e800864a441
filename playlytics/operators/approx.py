"""Approximate distinct counts and quantiles with mergeable sketches.

Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``): it keeps
a short exact coupon list while a group is small and switches to a fixed-size
HLL array (2^14 registers, about 0.8 % relative error) when it grows, so
small groups are not off by one and large ones need at most a few KB.
Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary).  Both are
built per task and merged, so their memory per group is bounded whatever the
group's size.  The error targets sit well inside the stated bounds (5 % for
counts, 1 % of rank for quantiles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions import clamped_duration, utc_date

# log2 of the HLL sketch's register count: relative error about 1.04 / 2^(14/2) = 0.8 %.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most n / accuracy (stated bound: n / 100).
QUANTILE_ACCURACY = 10_000
USER_TOTAL_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def _distinct_estimate(column: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).cast("double")


def _valid(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("is_valid"))


def approx_station_reach(enriched: DataFrame) -> DataFrame:
    """Estimated distinct liking listeners per station, for every station with such a play."""
    return (
        _valid(enriched)
        .filter(F.col("likes") == "1")
        .groupBy("station_id")
        .agg(_distinct_estimate("user_id").alias("n_users_est"))
    )


def approx_daily_active_users(enriched: DataFrame) -> DataFrame:
    """Estimated distinct listeners per UTC day."""
    return (
        _valid(enriched)
        .groupBy(utc_date("start_ts").alias("day"))
        .agg(_distinct_estimate("user_id").alias("n_users_est"))
    )


def approx_song_duration_quantiles(enriched: DataFrame) -> DataFrame:
    """Per song: exact play count and approximate median and 90th percentile of durations."""
    q = F.percentile_approx(clamped_duration("start_ts", "end_ts"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _valid(enriched)
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("n_plays"), q.alias("_q"))
        .select("song_id", "n_plays", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"))
    )


def approx_user_listening_quantiles(enriched: DataFrame, quantiles=USER_TOTAL_QUANTILES) -> DataFrame:
    """A few percentiles of total listening time per user, with the exact user count."""
    totals = _valid(enriched).groupBy("user_id").agg(F.sum(clamped_duration("start_ts", "end_ts")).alias("total_ms"))
    summary = totals.agg(
        F.percentile_approx("total_ms", list(quantiles), QUANTILE_ACCURACY).alias("_v"),
        F.count(F.lit(1)).alias("n_users"),
    )
    rows = F.arrays_zip(F.array(*(F.lit(float(q)) for q in quantiles)).alias("q"), F.col("_v").alias("value_ms"))
    return summary.select(F.inline(rows), "n_users").select(
        F.col("q").cast("double").alias("q"), F.col("value_ms").cast("bigint").alias("value_ms"), "n_users"
    )
