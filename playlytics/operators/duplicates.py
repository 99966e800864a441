"""Repeated plays and per-file arrival audit.

A play is repeated when its feed and all eleven play fields are equal (files
resent, or listed twice).  Grouping on those twelve columns uses partial
aggregation, so even one group holding a third of all rows is reduced in
every task before the shuffle; the first copy is picked with ``min_by``,
which is also partial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.sources.feeds import PLAY_COLUMNS, PLAY_FIELDS

COPY_KEY = ("source",) + PLAY_FIELDS
LATE_AFTER_SECONDS = 6 * 3600


def duplicate_plays(plays: DataFrame) -> DataFrame:
    """Groups of two or more identical plays, with copies and distinct files."""
    return (
        plays.groupBy(*COPY_KEY)
        .agg(F.count(F.lit(1)).alias("n_copies"), F.count_distinct("file_name").alias("n_files"))
        .filter(F.col("n_copies") >= 2)
        .select("source", "user_id", "song_id", "start_ts", "end_ts", "station_id", "n_copies", "n_files")
    )


def dedupe_plays(plays: DataFrame) -> DataFrame:
    """One row per distinct play: its first arrival (by arrived_at, file, row) and copy count."""
    first = F.min_by(F.struct("file_name", "row_no"), F.struct("arrived_at", "file_name", "row_no"))
    return (
        plays.groupBy(*COPY_KEY)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_copies"))
        .select(
            "source",
            F.col("_first.file_name").alias("file_name"),
            F.col("_first.row_no").alias("row_no"),
            *PLAY_FIELDS,
            "n_copies",
        )
        .select(*PLAY_COLUMNS, "n_copies")
    )


def file_arrival_audit(web_records: DataFrame, mobile_lines: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per feed file: rows received, plays kept and dropped, valid plays and late plays.

    ``enriched`` must be faithful-profile plays carrying ``arrived_at``: web
    starts are milliseconds and mobile starts seconds, compared here in whole
    seconds.
    """
    received = (
        web_records.groupBy("file_name")
        .agg(F.lit("web").alias("source"), F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("n_rows"))
        .unionByName(
            mobile_lines.groupBy("file_name").agg(
                F.lit("mobile").alias("source"), F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("n_rows")
            )
        )
    )
    start_s = F.when(F.col("source") == "web", F.floor(F.col("start_ts") / 1000)).otherwise(F.col("start_ts"))
    late = (start_s > 0) & (F.unix_seconds("arrived_at") - start_s > LATE_AFTER_SECONDS)
    kept = enriched.groupBy("source", "file_name").agg(
        F.count(F.lit(1)).alias("n_kept"),
        F.count_if(F.col("is_valid")).alias("n_valid"),
        F.count_if(late).alias("n_late"),
    )
    return (
        received.join(kept, ["source", "file_name"], "left")
        .select(
            "file_name",
            "source",
            "arrived_at",
            "n_rows",
            F.coalesce("n_kept", F.lit(0)).alias("n_kept"),
            (F.col("n_rows") - F.coalesce("n_kept", F.lit(0))).alias("n_dropped"),
            F.coalesce("n_valid", F.lit(0)).alias("n_valid"),
            F.coalesce("n_late", F.lit(0)).alias("n_late"),
        )
    )
