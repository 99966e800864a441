"""Distinct listeners over any span of days, from one small summary per day and station.

A summary is a HyperLogLog sketch of the listeners.  Sketches merge, so new plays are
added to stored summaries and every span is answered from the days it covers, without
reading old plays again.  Estimates are off by about 0.8 %.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions import utc_date
from playlytics.operators.approx import HLL_LG_K

SUMMARY_SCHEMA = "station_id STRING, day DATE, listeners BINARY"


def day_summaries(enriched: DataFrame) -> DataFrame:
    """``station_id, day, listeners``: a sketch of the users with a valid play, per UTC day and station."""
    by_day = enriched.filter("is_valid").groupBy("station_id", utc_date("start_ts").alias("day"))
    return by_day.agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("listeners"))


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """One summary per day and station out of several; a late play joins the day it was played."""
    both = summaries[0]
    for more in summaries[1:]:
        both = both.unionByName(more)
    return both.groupBy("station_id", "day").agg(F.hll_union_agg("listeners").alias("listeners"))


def rolling_reach(summaries: DataFrame, spans: Iterable[int]) -> DataFrame:
    """Estimated listeners per station and over all stations in the ``n_days`` days up to each day.

    Columns ``station_id, last_day, n_days, n_users_est, all_users_est``, for every day from
    the first to the last summary on which the station has a play within the span.
    """
    newest = summaries.agg(F.max("day")).scalar()

    def spanned(rows: DataFrame, *keys: str) -> DataFrame:
        each = rows.withColumn("n_days", F.explode(F.array(*map(F.lit, spans))))
        covered = F.sequence("day", F.least(F.expr("date_add(day, n_days - 1)"), newest))
        of_span = each.select(*keys, "n_days", F.explode(covered).alias("last_day"), "listeners").groupBy(*keys, "last_day", "n_days")
        return of_span.agg(F.hll_sketch_estimate(F.hll_union_agg("listeners")).cast("double").alias("n_users_est"))

    everywhere = spanned(summaries.groupBy("day").agg(F.hll_union_agg("listeners").alias("listeners")))
    return spanned(summaries, "station_id").join(
        everywhere.withColumnRenamed("n_users_est", "all_users_est"), ["last_day", "n_days"]
    ).select("station_id", "last_day", "n_days", "n_users_est", "all_users_est")
