"""Sharding along a Hilbert curve over document metadata.

Source, language and size are each cut into up to sixteen steps at their quantiles.
The three steps are the coordinates of a cell, and cells are visited in the order
of a Hilbert curve, so neighbours on the curve are close in every dimension.
Runs of that order, equal in rows, become the shards: each covers a compact
region, and a reader that filters on any of the columns can skip most shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlytics.llm.storage import stored

BITS = 4


def _trailing_ones(value: int) -> int:
    count = 0
    while value & 1:
        value, count = value >> 1, count + 1
    return count


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Position of a cell on the Hilbert curve; coordinates are integers below ``2 ** bits``.

    Goes from the highest bit to the lowest.  Each level's bits, one per
    dimension, name an orthant; turned into the current frame, the orthant's
    place in Gray code order is the next digit of the index, and it fixes the
    entry corner and direction of the frame below.
    """
    axes = len(coordinates)
    orthants = 1 << axes
    gray = [i ^ (i >> 1) for i in range(orthants)]
    order = [gray.index(i) for i in range(orthants)]
    entries = [0] + [gray[(i - 1) // 2 * 2] for i in range(1, orthants)]
    turns = [0] + [_trailing_ones(i if i % 2 else i - 1) % axes for i in range(1, orthants)]
    lookup = {name: F.array(*map(F.lit, table)) for name, table in (("order", order), ("entry", entries), ("turn", turns))}

    def rotated(value: Column, left: Column) -> Column:
        """``value`` of ``axes`` bits, rotated to the left."""
        doubled = value * (orthants + 1)  # two copies side by side
        return F.floor(doubled / F.pow(F.lit(2), axes - left)).cast("int").bitwiseAND(orthants - 1)

    def descend(state: Column, bit: Column) -> Column:
        corner = sum((F.getbit(c.cast("int"), bit).cast("int") * (1 << i) for i, c in enumerate(coordinates)), F.lit(0))
        turn = (state["turn"] + 1) % axes
        digit = F.get(lookup["order"], rotated(corner.bitwiseXOR(state["entry"]), (axes - turn) % axes))
        return F.struct(
            (state["index"] * orthants + digit).alias("index"),
            state["entry"].bitwiseXOR(rotated(F.get(lookup["entry"], digit), turn)).alias("entry"),
            ((state["turn"] + F.get(lookup["turn"], digit) + 1) % axes).alias("turn"),
        )

    start = F.struct(F.lit(0).alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("turn"))
    return F.aggregate(F.array(*map(F.lit, range(bits - 1, -1, -1))), start, descend)["index"]


def text_cuts(rows: DataFrame, column: str, steps: int = 1 << BITS) -> list[str]:
    """Values that cut the rows, in order of their whole text, into ``steps`` even steps; fewer if values are few.

    Values are sorted over all tasks; only the first value of every step is collected.
    """
    values = rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    in_order = stored(
        values.repartitionByRange("value").sortWithinPartitions("value").withColumn("part", F.spark_partition_id()), "ordered-values"
    )
    before, sizes = 0, []
    for part, n in sorted(map(tuple, in_order.groupBy("part").agg(F.sum("n").alias("n")).collect())):
        sizes.append((part, before))
        before += n
    starts = rows.sparkSession.createDataFrame(sizes, "part int, before bigint")
    earlier = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    rank = F.col("before") + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    ranked = in_order.join(F.broadcast(starts), "part").select("value", F.floor(rank * steps / F.lit(max(before, 1))).alias("step"))
    firsts = ranked.groupBy("step").agg(F.min("value").alias("value")).collect()
    return sorted(r["value"] for r in firsts)[1:]


def _step(value: Column, cuts: list) -> Column:
    """How many of the cut points the value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= value)) if cuts else F.lit(0)


def hilbert_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Deal every row of ``documents`` to a shard: doc_id, size, text_crc32, shard, slot, curve.

    Shard sizes differ by one row at most; ``slot`` numbers the rows of a shard
    without gaps from 0.  ``size`` is the text's UTF-8 bytes plus 1 and a null
    text has none.  Rows of one cell are ordered by the text's checksum, so equal
    texts stay together unless a shard ends between them.  Null metadata counts
    as the smallest value; repeated rows each take a slot.
    """
    content = F.coalesce(F.encode(F.col("text"), "UTF-8"), F.lit(b""))
    rows = stored(
        documents.select(
            "doc_id",
            (F.octet_length(content).cast("bigint") + 1).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.coalesce("source", F.lit("")).alias("by_source"),
            F.coalesce("lang", F.lit("")).alias("by_lang"),
        ),
        "shard-rows",
    )
    parts = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    sizes = rows.agg(F.percentile_approx("size", parts, 10_000)).first()[0] or []
    steps = [_step(F.col(c), text_cuts(rows, c)) for c in ("by_source", "by_lang")] + [_step(F.col("size"), sorted({n + 1 for n in sizes}))]
    placed = stored(
        rows.select("doc_id", "size", "text_crc32", hilbert_index(steps).alias("curve"))
        .repartitionByRange("curve", "text_crc32", "doc_id")
        .sortWithinPartitions("curve", "text_crc32", "doc_id")
        .withColumn("place", F.monotonically_increasing_id()),
        "shard-order",
    )
    return cut_runs(placed, shards)


def cut_runs(placed: DataFrame, shards: int) -> DataFrame:
    """Cut rows in the order of ``place`` into runs whose row counts differ by one at most.

    ``place`` holds the number of a sorted part in its upper bits and the row's
    position there in the lower 33, so one count per part turns it into a rank.
    """
    part = F.shiftright("place", 33)
    counted = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()
    before, total = [], 0
    for row in sorted(counted):
        before.append((row["part"], total))
        total += row["n"]
    starts = placed.sparkSession.createDataFrame(before, "part bigint, before bigint")
    position = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    rank = F.col("before") + position
    start = F.ceil(F.col("shard") * F.lit(total) / F.lit(shards)).cast("bigint")
    return (
        placed.withColumn("part", part)
        .join(F.broadcast(starts), "part")  # one row per sorted part
        .withColumn("rank", rank)
        .withColumn("shard", F.floor(F.col("rank") * shards / F.lit(max(total, 1))).cast("int"))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("rank") - start).alias("slot"), "curve")
    )


def write_shards(documents: DataFrame, path: str, shards: int = 8) -> None:
    """Write ``documents`` under ``path`` as one folder per shard, each in curve order."""
    places = hilbert_shards(documents, shards).select("doc_id", "shard", "slot")
    (
        documents.join(places, "doc_id")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .drop("slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
