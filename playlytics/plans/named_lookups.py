"""Lookup tables of any name, loaded from key-first text files by a column spec.

A spec names family and column of every value field: ``Song,id`` is one field and
``Artist,id,Load,no`` two.  A table holds one row per key and cell.  A load is all or
nothing: a bad spec or a short line fails it and leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.plans.stores import newest_snapshot, write_snapshot
from playlytics.sources.files import read_keyed_lines

CELL_SCHEMA = "stored_key STRING, cell STRING, value STRING, load_id BIGINT, file_name STRING, line_no BIGINT"


def cells_of(spec: str) -> list[str]:
    """The cells ``family:name`` that a column spec lists."""
    parts = [part.strip() for part in spec.split(",")]
    if len(parts) not in (2, 4) or not all(parts):
        raise ValueError(f"a column spec is 'family,name' or 'family,name,family,name', not {spec!r}")
    return [f"{family}:{name}" for family, name in zip(parts[::2], parts[1::2], strict=True)]


def load_named_lookup(spark: SparkSession, store: str, table: str, spec: str, files: str) -> DataFrame:
    """Load ``<files>/load_id=<n>/*`` into the table, creating it if absent; returns its cells.

    Loads apply in order of ``load_id`` and the last line of a key wins; keys that a load
    lacks stay.  Loading the same files again changes nothing.
    """
    cells = cells_of(spec)
    lines = read_keyed_lines(spark, files, len(cells))
    named = F.arrays_zip(F.array(*map(F.lit, cells)).alias("cell"), F.slice("fields", 1, len(cells)).alias("value"))
    rows = lines.select("stored_key", F.inline(named), "load_id", "file_name", "line_no").toDF("stored_key", "cell", "value", "load_id", "file_name", "line_no")
    table_dir = f"{store}/{table}"
    place = ("load_id", "file_name", "line_no")
    latest = F.max_by(F.struct("value", *place), F.struct(*place))
    merged = newest_snapshot(spark, table_dir, CELL_SCHEMA).unionByName(rows).groupBy("stored_key", "cell").agg(latest.alias("v"))
    return write_snapshot(merged.select("stored_key", "cell", "v.*"), table_dir).select("stored_key", "cell", "value")
