"""Forecast the plays of every station per day, with a test of the same forecast on known days.

A station's level is its mean over the last four weeks.  The week's rhythm is shared by all
stations, since one station alone has too few plays to show it; with few plays in all, the
rhythm is drawn towards an even week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions import utc_date

LEVEL_DAYS = 28  # whole weeks, so that every weekday weighs the same
AHEAD_DAYS = 14
EVEN_WEEK_PLAYS = 500.0  # plays per weekday at which the seen rhythm and an even week weigh the same


def station_days(enriched: DataFrame) -> DataFrame:
    """``station_id, day, n_plays`` of valid plays with times in epoch milliseconds."""
    return enriched.filter("is_valid").groupBy("station_id", utc_date("start_ts").alias("day")).agg(F.count("*").alias("n_plays"))


def _plays_up_to(last: Column) -> Column:
    """Plays of the ``LEVEL_DAYS`` days that end with ``last``."""
    return F.coalesce(F.sum(F.when(F.col("day").between(F.date_sub(last, LEVEL_DAYS - 1), last), F.col("n_plays"))), F.lit(0))


def station_demand_forecast(days: DataFrame) -> DataFrame:
    """``station_id, day, n_plays, forecast`` for the last ``AHEAD_DAYS`` known days and as many after them.

    ``days`` comes from ``station_days`` and is read several times, so pass a stored table.
    Forecasts of known days use only the days before all of them.
    """
    last = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    known, ahead = _plays_up_to(F.date_sub(last, AHEAD_DAYS)), _plays_up_to(last)
    levels = days.groupBy("station_id").agg(known.alias("known"), ahead.alias("ahead"))
    week = days.groupBy(F.dayofweek("day").alias("weekday")).agg(known.alias("known_weekday"), ahead.alias("ahead_weekday"))
    total = days.agg(known.alias("known"), ahead.alias("ahead"))

    def expected(span: str) -> Column:
        even = total.select(F.col(span) / 7).scalar()
        rhythm = (F.coalesce(f"{span}_weekday", F.lit(0)) + EVEN_WEEK_PLAYS) / (even + EVEN_WEEK_PLAYS)
        return F.col(span) / LEVEL_DAYS * rhythm

    grid = levels.withColumn("day", F.explode(F.sequence(F.date_sub(last, AHEAD_DAYS - 1), F.date_add(last, AHEAD_DAYS))))
    return (
        grid.withColumn("weekday", F.dayofweek("day"))
        .join(F.broadcast(week), "weekday", "left")  # seven rows
        .join(days, ["station_id", "day"], "left")
        .select(
            "station_id",
            "day",
            F.when(F.col("day") <= last, F.coalesce("n_plays", F.lit(0))).alias("n_plays"),
            F.when(F.col("day") <= last, expected("known")).otherwise(expected("ahead")).alias("forecast"),
        )
    )
