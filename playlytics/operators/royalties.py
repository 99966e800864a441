"""Royalty shares from listening time, with every play paid once.

A play that was resent has the same user, song, start and end; the first to arrive
counts.  Times are epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLAY_KEY = ("user_id", "song_id", "start_ts", "end_ts")


def paid_plays(enriched: DataFrame) -> DataFrame:
    """Valid plays once each, as first received: ``PLAY_KEY``, artist, ``arrived_at`` and duration ``ms``."""
    first = F.min_by(F.struct("resolved_artist_id", "arrived_at"), F.struct("arrived_at", "source", "file_name", "row_no"))
    counted = enriched.filter("is_valid").groupBy(*PLAY_KEY).agg(first.alias("first"))
    return counted.select(*PLAY_KEY, "first.*", (F.col("end_ts") - F.col("start_ts")).alias("ms"))


def listener_centric_royalties(enriched: DataFrame) -> DataFrame:
    """Per artist the share of all listening time, and the share when every listener has one equal vote.

    A listener's vote is split over the artists they heard by the time spent with each, so
    heavy listeners don't decide where the payments of others go.  Listeners without
    any time have no vote.
    """
    per_artist = paid_plays(enriched).groupBy("user_id", "resolved_artist_id").agg(F.sum("ms").alias("ms"))
    of_user = F.sum("ms").over(Window.partitionBy("user_id"))
    votes = per_artist.withColumn("vote", F.when(of_user > 0, F.col("ms") / of_user).otherwise(F.lit(0.0)))
    artists = votes.groupBy("resolved_artist_id").agg(
        F.count("*").alias("n_users"), F.sum("ms").alias("total_ms"), F.sum("vote").alias("votes")
    )
    # The votes of all artists add up to the number of voters.
    totals = artists.agg(F.sum("total_ms").alias("ms"), F.round(F.sum("votes")).alias("votes"))

    def share(part: str, whole: str) -> Column:
        total = totals.select(whole).scalar()
        return F.when(total > 0, F.col(part) / total).otherwise(F.lit(0.0))

    return artists.select(
        "resolved_artist_id", "n_users", "total_ms", share("total_ms", "ms").alias("time_share"), share("votes", "votes").alias("listener_share")
    )


def royalty_statements(enriched: DataFrame) -> DataFrame:
    """Listening time per month of arrival, month of listening and artist, with its share of the statement.

    A late play is paid in the statement of the month in which it arrived.
    """
    rows = paid_plays(enriched).groupBy(
        F.trunc(F.date_from_unix_date(F.floor(F.unix_millis("arrived_at") / 86_400_000).cast("int")), "month").alias("statement_month"),
        F.trunc(F.date_from_unix_date(F.floor(F.col("start_ts") / 86_400_000).cast("int")), "month").alias("play_month"),
        "resolved_artist_id",
    ).agg(F.count("*").alias("n_plays"), F.sum("ms").alias("total_ms"))
    totals = rows.groupBy("statement_month").agg(F.sum("total_ms").alias("statement_ms"))
    share = F.when(F.col("statement_ms") > 0, F.col("total_ms") / F.col("statement_ms")).otherwise(F.lit(0.0))
    return rows.join(totals, "statement_month").select(*rows.columns, share.alias("share"))
