"""Access to the stored input tables of one data set.

A data set is a folder holding one Parquet table per name: the two raw feeds
(``web_records``, ``mobile_lines``) and the four lookup loads (``station_geo``,
``song_artist``, ``user_artists``, ``subscriptions``).  Reads are lazy, so the
jobs' column selections and filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_TABLES = ("web_records", "mobile_lines")
LOOKUP_TABLES = ("station_geo", "song_artist", "user_artists", "subscriptions")


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


def _load_columns() -> list[T.StructField]:
    return [T.StructField("load_id", T.LongType()), T.StructField("line_no", T.LongType())]


# Fixed schemas of the stored tables: reads never infer, so planning a job
# launches no schema-discovery work and a changed file fails loudly.
TABLE_SCHEMAS = {
    "web_records": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("record_no", T.IntegerType()),
            T.StructField("arrived_at", T.TimestampType()),
            *_strings(
                "user_id", "song_id", "artist_id", "event_time", "start_time", "end_time",
                "geo_cd", "station_id", "song_end_type", "likes", "dislikes",
            ),
        ]
    ),
    "mobile_lines": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("arrived_at", T.TimestampType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "station_geo": T.StructType([*_strings("station_id", "geo_cd"), *_load_columns()]),
    "song_artist": T.StructType([*_strings("song_id", "artist_id"), *_load_columns()]),
    "user_artists": T.StructType([*_strings("user_id", "artist_ids"), *_load_columns()]),
    "subscriptions": T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("sub_start", T.LongType()),
            T.StructField("sub_end", T.LongType()),
            *_load_columns(),
        ]
    ),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table of the data set in ``base_dir``, read with its fixed schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class PlaySources:
    """The six input tables of one data set."""

    web_records: DataFrame
    mobile_lines: DataFrame
    station_geo: DataFrame
    song_artist: DataFrame
    user_artists: DataFrame
    subscriptions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> PlaySources:
        return cls(*(read_table(spark, base_dir, name) for name in FEED_TABLES + LOOKUP_TABLES))
