"""What plays tell about accounts: several songs at once, and subscriptions held in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.functions import cut_key, utc_timestamp

RANGE_MS = 3_600_000  # starts and ends of an account within one hour are put in order together


def shared_account_signals(enriched: DataFrame) -> DataFrame:
    """Accounts with two or more different plays on at the same moment.

    Columns ``user_id, max_plays, first_peak, overlap_ms, n_plays``.  Resent plays count
    once, and a play that starts just as another ends doesn't overlap it.  Starts and ends
    are put in order hour by hour, and an hour begins with the plays still on from the
    hours before, so a heavy account is spread over many tasks.
    """
    plays = enriched.filter("is_valid AND end_ts > start_ts").select("user_id", "song_id", "start_ts", "end_ts").distinct()
    ends = F.array(
        F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("end_ts").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
    )
    moments = (
        plays.select("user_id", F.inline(ends))
        .groupBy("user_id", F.floor(F.col("at") / RANGE_MS).alias("hour"), "at")
        .agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    )
    of_user = Window.partitionBy("user_id").orderBy("hour")
    hours = (
        moments.groupBy("user_id", "hour")
        .agg(F.sum("change").alias("change"), F.min("at").alias("first"))
        .select(
            "user_id",
            "hour",
            (F.sum("change").over(of_user) - F.col("change")).alias("on_before"),
            F.lead("first").over(of_user).alias("next_at"),
        )
    )
    of_hour = Window.partitionBy("user_id", "hour").orderBy("at")
    levels = moments.join(hours, ["user_id", "hour"]).select(
        "user_id",
        "at",
        "started",
        (F.col("on_before") + F.sum("change").over(of_hour)).alias("n_on"),
        F.coalesce(F.lead("at").over(of_hour), "next_at").alias("until"),
    )
    return (
        levels.groupBy("user_id")
        .agg(
            F.max("n_on").alias("max_plays"),
            utc_timestamp(F.min_by("at", F.struct(-F.col("n_on"), "at"))).alias("first_peak"),
            F.sum(F.when(F.col("n_on") >= 2, F.col("until") - F.col("at")).otherwise(0)).alias("overlap_ms"),
            F.sum("started").alias("n_plays"),
        )
        .filter("max_plays >= 2")
    )


def subscription_history(subscriptions: DataFrame) -> DataFrame:
    """``user_id, held``: every interval a user ever had over all loads, in epoch milliseconds.

    Intervals that hold no moment are left out; equal ones are kept once, so a user has at
    most one entry per load line.
    """
    bounds = F.struct(*(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sub_start", "sub_end")))
    rows = subscriptions.select(cut_key("user_id").alias("user_id"), bounds.alias("b")).select("user_id", "b.*")
    real = rows.filter("sub_start <= sub_end AND NOT (sub_start = 0 AND sub_end = 0)")
    interval = F.struct((F.col("sub_start") * 1000).alias("first"), (F.col("sub_end") * 1000).alias("last"))
    return real.groupBy("user_id").agg(F.collect_set(interval).alias("held"))


def subscribed_by_history(enriched: DataFrame, history: DataFrame) -> DataFrame:
    """Every play with ``was_subscribed``: whether any interval its user ever had holds its start.

    ``history`` has one row per user, so no play is lost or doubled; as a stored table it
    lets the join split a hot user, and plays pass by it unsorted.
    """
    within = F.exists("held", lambda i: (i["first"] <= F.col("start_ts")) & (F.col("start_ts") <= i["last"]))
    return enriched.join(history.hint("shuffle_hash"), "user_id", "left").select(
        "source", "file_name", "row_no", "user_id", "start_ts", "is_valid", "is_subscribed", F.coalesce(within, F.lit(False)).alias("was_subscribed")
    )
