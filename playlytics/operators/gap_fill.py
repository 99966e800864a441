"""Fill gaps in the song and station lookups with what the plays themselves say.

Many plays name their artist or geo code although the lookup has none for the song or
station.  When more than half of these plays agree, their value becomes a line of a new
lookup load, so that plays without a value of their own become usable as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions import cut_key
from playlytics.operators.enrich import INVALID
from playlytics.operators.lookups import LOOKUP_SPECS, all_lookup_rows

# Kind of id, with the play's own value for it and the lookup that holds the shared one.
GAP_KINDS = {"song": ("song_id", "artist_id", "song_artist"), "station": ("station_id", "geo_cd", "station_geo")}


def lookup_gap_fills(plays: DataFrame, station_geo: DataFrame, song_artist: DataFrame) -> DataFrame:
    """``kind, id, value, n_votes, n_agree, n_filled, stored_key`` for every gap that a majority of plays fills.

    ``plays`` holds every play once.  They are counted per id and value before anything else,
    so a hit song or a heavy station meets its lookup as one row.  ``stored_key`` is the key
    to write: readers take the greatest of the stored keys that share an id.
    """
    named = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col(own).alias("own")) for kind, (key, own, _) in GAP_KINDS.items()))
    counts = plays.select(F.inline(named)).filter((F.col("id") != "") & ~F.contains("id", F.lit(" "))).groupBy("kind", "id", "own").agg(F.count("*").alias("n"))
    vote = F.when(~F.col("own").isin("", INVALID), F.col("n"))
    votes = counts.groupBy("kind", "id").agg(
        F.max_by("own", vote).alias("value"),
        F.sum(vote).alias("n_votes"),
        F.max(vote).alias("n_agree"),
        F.coalesce(F.sum(F.when(F.col("own") == "", F.col("n"))), F.lit(0)).alias("n_filled"),
    )
    kind_of = F.when(F.col("lookup") == "song_artist", "song").otherwise("station")
    known = (
        all_lookup_rows({"station_geo": station_geo, "song_artist": song_artist})
        .groupBy(kind_of.alias("kind"), cut_key("stored_key").alias("id"))
        .agg(F.max_by("value", F.struct("stored_key", "load_id", "line_no")).alias("current"), F.max("stored_key").alias("stored_key"))
    )
    gap = F.coalesce("current", F.lit("")).isin("", INVALID)
    return (
        votes.filter(F.col("n_agree") * 2 > F.col("n_votes"))
        .join(known, ["kind", "id"], "left")
        .filter(gap)
        .select("kind", "id", "value", "n_votes", "n_agree", "n_filled", F.coalesce("stored_key", "id").alias("stored_key"))
    )


def fills_as_load(fills: DataFrame, kind: str, load_id: int) -> DataFrame:
    """The fills of one kind as the lines of lookup load ``load_id``, in the columns of that lookup.

    Lines are numbered without gathering them in one task, so numbers rise but may leave gaps.
    """
    key, (value,) = LOOKUP_SPECS[GAP_KINDS[kind][2]]
    return fills.filter(F.col("kind") == kind).select(
        F.col("stored_key").alias(key),
        F.col("value").alias(value),
        F.lit(load_id).cast("bigint").alias("load_id"),
        (F.monotonically_increasing_id() + 1).alias("line_no"),
    )
