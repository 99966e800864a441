"""Hourly plays per station with every late play counted, and how many of them came late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.functions import utc_hour_start

LATE_MS = 6 * 3_600_000  # the delay after which the streamed counts drop a play


def station_hourly_plays(enriched: DataFrame) -> DataFrame:
    """Plays and likes per UTC hour and station, and how many of each a stream would lose to lateness.

    A play is late when it began over six hours before the newest valid play of all earlier
    arrivals.  Plays without the late ones are what the streamed counts hold.
    """
    valid = enriched.filter("is_valid").select("arrived_at", "station_id", "start_ts", "likes")
    # One row per arrival: a small table, in order of arrival.
    earlier = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = valid.groupBy("arrived_at").agg(F.max("start_ts").alias("newest")).select(
        "arrived_at", (F.max("newest").over(earlier) - LATE_MS).alias("watermark")
    )
    liked, late = F.col("likes") == "1", F.coalesce(F.col("start_ts") < F.col("watermark"), F.lit(False))
    return (
        valid.join(marks, "arrived_at")
        .groupBy(utc_hour_start("start_ts").alias("window_start"), "station_id")
        .agg(
            F.count("*").alias("n_plays"),
            F.count_if(liked).alias("n_likes"),
            F.count_if(late).alias("n_late_plays"),
            F.count_if(liked & late).alias("n_late_likes"),
        )
    )
