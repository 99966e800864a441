"""Bring stored enriched plays up to date after a lookup load, touching only what it can change.

The lookups before and after the load are compared key by key.  A play can change only if
its user's entry did, or if it has no geo code or artist of its own and its station's or
song's entry did.  Only these plays are enriched again, and only partitions that hold
a changed play are written again.  Plays meet their users' changes once and are then kept
aside, so that no later step joins or copies them a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.operators.enrich import ENRICHED_COLUMNS, enrich_plays
from playlytics.operators.lookups import CurrentLookups
from playlytics.plans.workspace import stored
from playlytics.profile import FAITHFUL, Profile
from playlytics.sources.feeds import PLAY_COLUMNS

REPORTED = ("resolved_geo_cd", "resolved_artist_id", "is_follower", "is_subscribed", "invalid_reason")


def changed_keys(before: DataFrame, after: DataFrame, flag: str) -> DataFrame:
    """Keys (first column) whose entry appeared, went or has another value, marked by ``flag``."""
    key, *values = after.columns
    old, new = (t.select(key, F.struct(*values).alias(name)) for t, name in ((before, "_old"), (after, "_new")))
    return old.join(new, key, "full").filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(key, F.lit(True).alias(flag))


def backfill_plays(
    plays: DataFrame, path: str, partition: str, before: CurrentLookups, after: CurrentLookups, profile: Profile = FAITHFUL
) -> DataFrame:
    """Update the play store ``plays`` under ``path``, partitioned by ``partition``, to the lookups ``after``.

    Returns one row per play whose enrichment changed, with the five derived values before
    (``old_``) and after (``new_``).  Running it again returns no rows.  All plays are
    kept aside before partitions are replaced.
    """
    songs = changed_keys(before.song_artist, after.song_artist, "_artist")
    nameless = F.coalesce(F.col("artist_id") == "", F.lit(False))
    by_song = plays.filter(nameless).join(songs, "song_id", "left").unionByName(plays.filter(~nameless).withColumn("_artist", F.lit(None).cast("boolean")))
    touched = F.coalesce(F.col("_user") | F.col("_artist") | (F.col("_geo") & (F.col("geo_cd") == "")), F.lit(False))
    marked = stored(
        by_song.join(changed_keys(before.station_geo, after.station_geo, "_geo"), "station_id", "left")
        .join(changed_keys(before.per_user(), after.per_user(), "_user"), "user_id", "left")
        .select(*ENRICHED_COLUMNS, partition, touched.alias("touched")),
        "marked-plays",
    )
    old = F.struct(*REPORTED).alias("old")
    again = stored(enrich_plays(marked.filter("touched").select(*PLAY_COLUMNS, partition, old), after, profile), "backfilled-plays")
    differs = ~F.col("old").eqNullSafe(F.struct(*REPORTED))
    changes = again.filter(differs)

    dealt = [r[0] for r in changes.select(partition).distinct().collect()]  # days or runs: few
    rewritten = F.col(partition).isin([d for d in dealt if d is not None])
    if None in dealt:
        rewritten = rewritten | F.col(partition).isNull()
    if dealt:
        columns = (*ENRICHED_COLUMNS, partition)
        whole = marked.filter(~F.col("touched") & rewritten).select(*columns).unionByName(again.filter(rewritten).select(*columns))
        whole.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
    names = [F.col(f"{source}{c}").alias(f"{label}_{c}") for c in REPORTED for label, source in (("old", "old."), ("new", ""))]
    return changes.select("source", "file_name", "row_no", *names)
