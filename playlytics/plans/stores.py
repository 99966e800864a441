"""Stored tables: the keyed lookup tables and the day-partitioned play table.

Keyed lookup tables live under ``<store>/<lookup>/snapshot=<n>/`` as Parquet.
A refresh reads the newest complete snapshot (created empty when the lookup
has none), merges the new load rows into it with one aggregation by stored
key (last write by ``(load_id, line_no)`` wins, other keys survive) and writes
the result as the next snapshot; the snapshot being read is never written.
Snapshots keep each key's ``load_id`` and ``line_no``, so applying a load
again changes nothing.  One writer per store is assumed.

The play table is partitioned by UTC play day and written with dynamic
partition overwrite, so a rerun replaces exactly the days it holds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics.functions import cut_key, digits_to_long, follow_list, utc_date
from playlytics.operators.lookups import LOOKUP_SPECS, CurrentLookups
from playlytics.operators.reach import SUMMARY_SCHEMA, day_summaries, merge_summaries
from playlytics.plans.workspace import fresh_subdir

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("stored_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("value2", T.StringType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
    ]
)


def filesystem_for(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path itself (for listing snapshots)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _complete_snapshots(spark: SparkSession, table_dir: str) -> list[int]:
    """Snapshot numbers under ``table_dir`` whose write completed (``_SUCCESS`` present)."""
    fs, hpath = filesystem_for(spark, table_dir)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("snapshot=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def newest_snapshot(spark: SparkSession, table_dir: str, schema: T.StructType | str) -> DataFrame:
    """The newest complete snapshot under ``table_dir``; empty when there is none."""
    snapshots = _complete_snapshots(spark, table_dir)
    if not snapshots:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/snapshot={snapshots[-1]}")


def write_snapshot(rows: DataFrame, table_dir: str) -> DataFrame:
    """Write ``rows`` as the next snapshot; one that failed midway keeps its number and is never read."""
    spark = rows.sparkSession
    fs, hpath = filesystem_for(spark, table_dir)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    target = f"{table_dir}/snapshot={max((int(n.split('=', 1)[1]) for n in names if n.startswith('snapshot=')), default=0) + 1}"
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def read_keyed_table(spark: SparkSession, store: str, lookup: str, create: bool = False) -> DataFrame:
    """The newest complete snapshot of a keyed lookup table.

    A missing table is an error unless ``create`` is set, in which case it
    reads as empty (the table is created by the next write).
    """
    snapshots = _complete_snapshots(spark, f"{store}/{lookup}")
    if not snapshots:
        if create:
            return spark.createDataFrame([], SNAPSHOT_SCHEMA)
        raise FileNotFoundError(f"keyed table {lookup!r} does not exist in {store}")
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{store}/{lookup}/snapshot={snapshots[-1]}")


def merge_loads(snapshot: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Last write per stored key over a snapshot and new load rows (long form)."""
    latest = F.max_by(F.struct("value", "value2", "load_id", "line_no"), F.struct("load_id", "line_no"))
    both = snapshot.unionByName(load_rows.select(*SNAPSHOT_SCHEMA.fieldNames()))
    return both.groupBy("stored_key").agg(latest.alias("v")).select(
        "stored_key", "v.value", "v.value2", "v.load_id", "v.line_no"
    )


def apply_loads(spark: SparkSession, store: str, lookup: str, load_rows: DataFrame) -> DataFrame:
    """Merge load rows into one keyed table, creating it if absent; returns the new snapshot."""
    current = read_keyed_table(spark, store, lookup, create=True)
    return write_snapshot(merge_loads(current, load_rows), f"{store}/{lookup}")


def refresh_lookups(spark: SparkSession, store: str, load_rows: DataFrame, lookups: Iterable[str] = tuple(LOOKUP_SPECS)) -> DataFrame:
    """Apply load rows (long form with ``lookup``) to the keyed tables of ``lookups``.

    By default these are the four that plays are enriched with; any other name
    gets a table of its own.  Returns ``lookup, stored_key, value, value2,
    last_load_id`` over these tables afterwards.
    """
    out = None
    for lookup in lookups:
        table = apply_loads(spark, store, lookup, load_rows.filter(F.col("lookup") == lookup))
        rows = table.select(
            F.lit(lookup).alias("lookup"),
            "stored_key",
            "value",
            "value2",
            F.col("load_id").alias("last_load_id"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def write_daily_partitions(enriched: DataFrame, path: str) -> DataFrame:
    """Store plays partitioned by UTC day of ``start_ts``, replacing only the days present.

    ``day`` is NULL when ``start_ts`` is 0.  Returns the stored table.
    """
    day = F.when(F.col("start_ts") == 0, F.lit(None).cast("date")).otherwise(utc_date("start_ts"))
    with_day = enriched.withColumn("day", day)
    # Rebalance by day: adaptive execution splits a heavy day over several
    # tasks and packs light days together, instead of one task per day.
    (
        with_day.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    # A fixed schema: ``day`` stays a date even when every play is undated.
    return enriched.sparkSession.read.schema(with_day.schema).parquet(path)


def current_lookups_from_store(spark: SparkSession, store: str) -> CurrentLookups:
    """The four lookups as stored tables of one row per cut key, from the keyed tables in ``store``.

    Every keyed table must exist; a missing one fails at once.  Stored, so that joins with
    plays can split a hot key.
    """
    tables = {name: read_keyed_table(spark, store, name) for name in LOOKUP_SPECS}

    def one_value(name: str, key_alias: str, value_alias: str) -> DataFrame:
        pick = F.max_by(F.col("value"), F.struct("stored_key", "load_id", "line_no"))
        return tables[name].groupBy(cut_key("stored_key").alias(key_alias)).agg(pick.alias(value_alias))

    follows = one_value("user_artists", "user_id", "artist_ids").select(
        "user_id", follow_list("artist_ids").alias("follows")
    )
    bound = F.struct(
        F.coalesce(digits_to_long("value", "subscription start"), F.lit(0)).alias("sub_start"),
        F.coalesce(digits_to_long("value2", "subscription end"), F.lit(0)).alias("sub_end"),
    )
    subs = (
        tables["subscriptions"]
        .groupBy(cut_key("stored_key").alias("user_id"))
        .agg(F.max_by(bound, F.struct("stored_key", "load_id", "line_no")).alias("b"))
        .select("user_id", "b.sub_start", "b.sub_end")
    )
    return CurrentLookups(
        one_value("station_geo", "station_id", "lookup_geo_cd"),
        one_value("song_artist", "song_id", "lookup_artist_id"),
        follows,
        subs,
    ).stored(fresh_subdir(spark, "current_lookups"))


def add_to_reach(spark: SparkSession, store: str, enriched: DataFrame) -> DataFrame:
    """Add plays to the stored listener summaries per day and station; returns all summaries."""
    stored = newest_snapshot(spark, store, SUMMARY_SCHEMA)
    return write_snapshot(merge_summaries(stored, day_summaries(enriched)), store)


def close_statements(spark: SparkSession, store: str, statements: DataFrame) -> DataFrame:
    """Store the royalty statements of months that have none yet; closed ones stay as they were.

    ``statements`` must come from all plays received so far, so that none is paid again.
    """
    closed = newest_snapshot(spark, store, statements.schema)
    new = statements.join(closed.select("statement_month").distinct(), "statement_month", "left_anti")
    return write_snapshot(closed.unionByName(new), store)


def upsert_with_changes(spark: SparkSession, store: str, lookup: str, load_rows: DataFrame) -> DataFrame:
    """Merge one load into a keyed table as a new snapshot and classify every key.

    Columns ``lookup, stored_key, value, value2, load_id, change``: 'insert'
    for a key new to the table, 'update' when its value changed, 'same' when
    the load rewrote it unchanged, 'keep' when the load lacks it.  The
    snapshot read is never written; merging the same load again gives no
    'insert' or 'update'.
    """
    before = read_keyed_table(spark, store, lookup, create=True)
    after = apply_loads(spark, store, lookup, load_rows)
    in_load = load_rows.select("stored_key").distinct().withColumn("_in_load", F.lit(True))
    old = before.select("stored_key", F.col("value").alias("_old"), F.col("value2").alias("_old2"), F.lit(True).alias("_known"))
    change = (
        F.when(F.col("_in_load").isNull(), F.lit("keep"))
        .when(F.col("_known").isNull(), F.lit("insert"))
        .when((F.col("_old") == F.col("value")) & F.col("_old2").eqNullSafe(F.col("value2")), F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return (
        after.join(old, "stored_key", "left")
        .join(in_load, "stored_key", "left")
        .select(F.lit(lookup).alias("lookup"), "stored_key", "value", "value2", "load_id", change.alias("change"))
    )
