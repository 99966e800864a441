"""Repair ids that miss their lookup only through letter case or white space at their ends."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_KINDS = ("user", "song", "station")
END_SPACE = " \t\n\r"


def folded(c: Column | str) -> Column:
    """An id without white space at its ends and with a to z in upper case; other letters stay."""
    return F.translate(F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(END_SPACE)), string.ascii_lowercase, string.ascii_uppercase)


def known_ids(station_geo: DataFrame, song_artist: DataFrame, *per_user: DataFrame) -> DataFrame:
    """``kind, known_id`` of every lookup key; users of either of their lookups are known."""
    named = [("station", station_geo.select("station_id")), ("song", song_artist.select("song_id")), *(("user", t.select("user_id")) for t in per_user)]
    return reduce(DataFrame.union, (ids.select(F.lit(kind), F.col(ids.columns[0])) for kind, ids in named)).toDF("kind", "known_id").distinct()


def misspelled_id_repairs(plays: DataFrame, known: DataFrame) -> DataFrame:
    """``kind, given_id, repaired_id, n_plays`` for every unknown id that means exactly one known id.

    Plays are first counted per id, so a common id meets the lookups as one row.  An id
    that could mean several known ids, or none, isn't repaired.
    """
    ids = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("given_id")) for kind in ID_KINDS))
    given = plays.select(F.inline(ids)).groupBy("kind", "given_id").agg(F.count("*").alias("n_plays"))
    index = known.groupBy("kind", folded("known_id").alias("folded")).agg(F.min("known_id").alias("repaired_id"), F.count("*").alias("n"))
    unknown = given.join(known.withColumnRenamed("known_id", "given_id"), ["kind", "given_id"], "left_anti")
    meant = unknown.withColumn("folded", folded("given_id")).filter("folded != ''").join(index.filter("n = 1"), ["kind", "folded"])
    return meant.select("kind", "given_id", "repaired_id", "n_plays")


def repair_ids(plays: DataFrame, repairs: DataFrame) -> DataFrame:
    """The plays with repaired ids; what was given stands beside them as ``given_<kind>_id``."""
    out = plays
    for kind in ID_KINDS:
        own = repairs.filter(F.col("kind") == kind).select(F.col("given_id").alias(f"given_{kind}_id"), F.col("repaired_id").alias("_repaired"))
        out = out.withColumnRenamed(f"{kind}_id", f"given_{kind}_id").join(own, f"given_{kind}_id", "left")
        out = out.withColumn(f"{kind}_id", F.coalesce("_repaired", f"given_{kind}_id")).drop("_repaired")
    return out.select(*plays.columns, *(f"given_{kind}_id" for kind in ID_KINDS))
