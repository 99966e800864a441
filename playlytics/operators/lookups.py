"""Keyed lookup tables built from successive lookup loads.

Each lookup load is a key-first text file; loads are numbered (``load_id``) and
lines are numbered within a load (``line_no``).  The keyed table keeps, per
stored key, the value of its last write: the row with the greatest
``(load_id, line_no)``.  Keys absent from a later load keep their value.

Readers cut a stored key at its first space; when several stored keys cut to
the same lookup key, the greatest stored key (code-point order) wins.  Both
reductions are one ``max_by`` aggregation each, so every lookup is reduced to
one row per key before it meets the plays and no join can fan out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions import cut_key, follow_list

# Lookup names with their stored key column and value columns.
LOOKUP_SPECS = {
    "station_geo": ("station_id", ("geo_cd",)),
    "song_artist": ("song_id", ("artist_id",)),
    "user_artists": ("user_id", ("artist_ids",)),
    "subscriptions": ("user_id", ("sub_start", "sub_end")),
}


def _bound_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def lookup_rows(name: str, df: DataFrame) -> DataFrame:
    """One lookup's load rows in the common long form.

    Columns ``lookup, stored_key, value, value2, load_id, line_no``; for
    subscriptions the bounds are decimal text, a NULL bound "" and ``value2``
    the end bound; other lookups have a NULL ``value2``.
    """
    key, values = LOOKUP_SPECS[name]
    if name == "subscriptions":
        value, value2 = _bound_text("sub_start"), _bound_text("sub_end")
    else:
        value, value2 = F.col(values[0]), F.lit(None).cast("string")
    return df.select(
        F.lit(name).alias("lookup"),
        F.col(key).alias("stored_key"),
        value.alias("value"),
        value2.alias("value2"),
        F.col("load_id").cast("bigint").alias("load_id"),
        F.col("line_no").cast("bigint").alias("line_no"),
    )


def all_lookup_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every load row of the given lookups, in the common long form."""
    frames = [lookup_rows(name, df) for name, df in tables.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def keyed_tables(rows: DataFrame) -> DataFrame:
    """The keyed tables after applying every given load: last write per stored key.

    Columns ``lookup, stored_key, value, value2, last_load_id``.
    """
    latest = F.max_by(F.struct("value", "value2", "load_id"), F.struct("load_id", "line_no"))
    return rows.groupBy("lookup", "stored_key").agg(latest.alias("v")).select(
        "lookup", "stored_key", "v.value", "v.value2", F.col("v.load_id").alias("last_load_id")
    )


def keyed_tables_as_of(rows: DataFrame, load_id: int) -> DataFrame:
    """The keyed tables as they stood right after load ``load_id``."""
    return keyed_tables(rows.filter(F.col("load_id") <= load_id))


def current_values(rows: DataFrame) -> DataFrame:
    """Value per cut lookup key: last write of the greatest stored key.

    One aggregation: ordering by ``(stored_key, load_id, line_no)`` picks the
    greatest stored key and, within it, its last write.
    Columns ``lookup, lookup_key, value, value2``.
    """
    pick = F.max_by(F.struct("value", "value2"), F.struct("stored_key", "load_id", "line_no"))
    return rows.groupBy("lookup", cut_key("stored_key").alias("lookup_key")).agg(pick.alias("v")).select(
        "lookup", "lookup_key", "v.value", "v.value2"
    )


def lookup_current(station_geo: DataFrame, song_artist: DataFrame, user_artists: DataFrame) -> DataFrame:
    """Current value per key of the station, song and follow lookups."""
    rows = all_lookup_rows(
        {"station_geo": station_geo, "song_artist": song_artist, "user_artists": user_artists}
    )
    return current_values(rows).select("lookup", "lookup_key", "value")


def _current_one(name: str, df: DataFrame, key_alias: str, value_alias: str) -> DataFrame:
    key, (value,) = LOOKUP_SPECS[name]
    pick = F.max_by(F.col(value), F.struct(key, "load_id", "line_no"))
    return df.groupBy(cut_key(key).alias(key_alias)).agg(pick.alias(value_alias))


def station_geo_current(station_geo: DataFrame) -> DataFrame:
    """``station_id, lookup_geo_cd``: current geo per station key."""
    return _current_one("station_geo", station_geo, "station_id", "lookup_geo_cd")


def song_artist_current(song_artist: DataFrame) -> DataFrame:
    """``song_id, lookup_artist_id``: current artist per song key."""
    return _current_one("song_artist", song_artist, "song_id", "lookup_artist_id")


def user_artists_current(user_artists: DataFrame) -> DataFrame:
    """``user_id, artist_ids``: current followed-artist list text per user key."""
    return _current_one("user_artists", user_artists, "user_id", "artist_ids")


def follows_current(user_artists: DataFrame) -> DataFrame:
    """``user_id, follows``: current followed artists per user as an array."""
    return user_artists_current(user_artists).select("user_id", follow_list("artist_ids").alias("follows"))


def subscription_current(subscriptions: DataFrame) -> DataFrame:
    """``user_id, sub_start, sub_end``: current bounds per user key, NULL read as 0."""
    bounds = F.struct(
        F.coalesce("sub_start", F.lit(0)).cast("bigint").alias("sub_start"),
        F.coalesce("sub_end", F.lit(0)).cast("bigint").alias("sub_end"),
    )
    pick = F.max_by(bounds, F.struct("user_id", "load_id", "line_no"))
    return subscriptions.groupBy(cut_key("user_id").alias("uid")).agg(pick.alias("b")).select(
        F.col("uid").alias("user_id"), "b.sub_start", "b.sub_end"
    )


@dataclass(frozen=True)
class CurrentLookups:
    """The four lookups reduced to one row per (cut) key, ready to join with plays."""

    station_geo: DataFrame  # station_id, lookup_geo_cd
    song_artist: DataFrame  # song_id, lookup_artist_id
    follows: DataFrame  # user_id, follows (array)
    subscriptions: DataFrame  # user_id, sub_start, sub_end
    listeners: DataFrame | None = None  # user_id, follows, sub_start, sub_end; one row per user of either lookup

    def per_user(self) -> DataFrame:
        """Follows and subscription bounds side by side, so that plays join once by user."""
        if self.listeners is not None:
            return self.listeners
        return self.follows.join(self.subscriptions, "user_id", "full")

    def stored(self, path: str) -> CurrentLookups:
        """Write the reduced lookups under ``path`` and return them as stored tables."""

        def table(name: str, rows: DataFrame) -> DataFrame:
            rows.write.parquet(f"{path}/{name}")
            return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/{name}")

        listeners = table("listeners", self.per_user())
        return CurrentLookups(
            table("station_geo", self.station_geo),
            table("song_artist", self.song_artist),
            listeners.select("user_id", "follows").where("follows IS NOT NULL"),
            listeners.select("user_id", "sub_start", "sub_end").where("sub_start IS NOT NULL"),
            listeners,
        )

    @classmethod
    def from_loads(
        cls, station_geo: DataFrame, song_artist: DataFrame, user_artists: DataFrame, subscriptions: DataFrame
    ) -> CurrentLookups:
        return cls(
            station_geo_current(station_geo),
            song_artist_current(song_artist),
            follows_current(user_artists),
            subscription_current(subscriptions),
        )


def key_collisions(rows: DataFrame) -> DataFrame:
    """Cut lookup keys reached by two or more distinct stored keys, with the winner."""
    return (
        rows.select("lookup", "stored_key")
        .groupBy("lookup", cut_key("stored_key").alias("lookup_key"))
        .agg(F.count_distinct("stored_key").alias("n_stored_keys"), F.max("stored_key").alias("winner"))
        .filter(F.col("n_stored_keys") >= 2)
    )


def change_history(rows: DataFrame) -> DataFrame:
    """Per stored key: lines written, loads, distinct values, first and last load.

    A value is the pair ``(value, value2)``; a NULL subscription bound is its
    own value, distinct from any number.
    """
    return rows.groupBy("lookup", "stored_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("load_id").alias("n_loads"),
        F.count_distinct(F.struct("value", "value2")).alias("n_values"),
        F.min("load_id").alias("first_load_id"),
        F.max("load_id").alias("last_load_id"),
    )


def change_history_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Long-form rows where a NULL subscription bound stays distinguishable from any number."""
    frames = []
    for name, df in tables.items():
        key, values = LOOKUP_SPECS[name]
        if name == "subscriptions":
            # NULL is its own value: mark it so that it is neither "" nor a number.
            v1 = F.coalesce(F.col("sub_start").cast("string"), F.lit("<null>"))
            v2 = F.coalesce(F.col("sub_end").cast("string"), F.lit("<null>"))
        else:
            v1, v2 = F.col(values[0]), F.lit("")
        frames.append(
            df.select(
                F.lit(name).alias("lookup"),
                F.col(key).alias("stored_key"),
                v1.alias("value"),
                v2.alias("value2"),
                F.col("load_id").cast("bigint").alias("load_id"),
                F.col("line_no").cast("bigint").alias("line_no"),
            )
        )
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def subscription_anomalies(current: DataFrame) -> DataFrame:
    """Users whose current bounds are empty, open or reversed (first matching kind)."""
    kind = (
        F.when((F.col("sub_start") == 0) & (F.col("sub_end") == 0), F.lit("none"))
        .when(F.col("sub_start") == 0, F.lit("no_start"))
        .when(F.col("sub_end") == 0, F.lit("no_end"))
        .when(F.col("sub_end") < F.col("sub_start"), F.lit("reversed"))
    )
    return current.select("user_id", "sub_start", "sub_end", kind.alias("kind")).filter(F.col("kind").isNotNull())
