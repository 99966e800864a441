"""Exact search for the largest inner products, with vectors in buckets of similar length.

Vectors are sorted by length and packed into buckets.  A query takes its first
threshold from the bucket of the longest vectors.  For every other bucket the
threshold becomes a cosine that a vector in it must reach at least:

* over 1, the whole bucket is skipped (length pruning);
* else the cosine confines the coordinate where the query is largest to an
  interval, and only vectors within it stay (coordinate pruning).

What stays is verified by its inner product.  Queries and buckets meet as blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics.llm.storage import stored

BLOCK = T.StructType(
    [
        T.StructField("dimension", T.IntegerType()),
        T.StructField("longest", T.DoubleType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("vectors", T.BinaryType()),
    ]
)
HIT = T.StructType([T.StructField(n, T.LongType()) for n in ("query_id", "vec_id", "score")])
BUCKETS_PER_TASK = 4
SLACK = 1e-9  # rounding of the bounds; never decides a score


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector`` of whole numbers, ``floor(scale * x)``; unusable vectors are left out."""
    usable = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return embeddings.where(usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("vector"))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack vectors into blocks of up to ``rows``, longest vectors first, one dimension each."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["dimension"].to_numpy()
            cuts = np.flatnonzero(np.diff(sizes, prepend=-1)).tolist() + [len(sizes)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                for i in range(a, b, rows):
                    part = batch.slice(i, min(rows, b - i))
                    matrix = part["vector"].flatten().to_numpy()
                    columns = [[int(sizes[a])], [part["length"][0].as_py()], [part["vec_id"].to_numpy().tobytes()], [matrix.tobytes()]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.float64(), pa.binary(), pa.binary()), strict=True)], names=BLOCK.names)

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    measured = vectors.select("vec_id", "vector", F.size("vector").alias("dimension"), length.alias("length"))
    order = [F.col("dimension"), F.desc("length"), F.col("vec_id")]
    return measured.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(packed, BLOCK)


def _read(dimension: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(vectors, np.int64).reshape(len(found), dimension)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Whole-number products; by floating point where every partial sum is exact there."""
    bound = float(np.abs(vectors).max(initial=0)) * float(np.abs(query).max(initial=0)) * len(query)
    return (vectors.astype(np.float64) @ query.astype(np.float64)).astype(np.int64) if bound < 2**53 else vectors @ query


def search_bucket(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """Up to ``k`` best products per query in one bucket, of those that reach the query's ``least``."""
    hits = []
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
    units = vectors / np.maximum(lengths, 1e-300)[:, None]
    longest = lengths.max(initial=0.0)
    for query, query_id, threshold in zip(queries, query_ids.tolist(), least.tolist(), strict=True):
        size = float(np.sqrt((query.astype(float) ** 2).sum()))
        reach = size * longest
        keep = ids != query_id
        if threshold > 0:
            if threshold > reach * (1 + SLACK):
                continue
            cosine = min(1.0, threshold / reach)
            axis = int(np.argmax(np.abs(query)))
            own = query[axis] / size
            spread = np.sqrt(max(0.0, (1 - cosine**2) * (1 - own**2))) + SLACK
            # The tightest admitted coordinate on the query's side; the other side needs own**2 > cosine**2.
            side = np.sign(own) * units[:, axis]
            keep &= side >= abs(own) * cosine - spread
            if abs(own) < cosine:
                keep &= side <= abs(own) * cosine + spread
        places = np.flatnonzero(keep)
        scores = _products(vectors[places], query)
        enough = scores >= threshold
        places, scores = places[enough], scores[enough]
        hits += [(query_id, int(ids[places[i]]), int(scores[i])) for i in _best(scores, ids[places], k)]
    return hits


def top_products(embeddings: DataFrame, is_query: Column, k: int = 5, bucket_rows: int = 2048, query_rows: int = 512) -> DataFrame:
    """The ``k`` highest products of each query row with all other rows: query_id, rank, vec_id, score.

    Ties go to the smaller vec_id; a query with fewer partners returns them all.
    Vectors that are null or hold a null or non-finite component take no part, and
    only vectors of one dimension are compared.  Rows with the query's own id are
    never its partners.  An empty table gives an empty result.
    """
    vectors = stored(whole_vectors(embeddings), "whole-vectors")
    buckets = stored(_blocks(vectors, bucket_rows), "vector-buckets")
    # Buckets are dealt to parts, and every query block visits each part: no task holds all rows of a dimension.
    # Each part takes a copy of all queries, so there are no more parts than tasks of a shuffle.
    parts = min(buckets.count() // BUCKETS_PER_TASK + 1, int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    one_part = F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int").alias("part")
    queries = stored(_blocks(vectors.where(is_query), query_rows), "query-blocks").select(
        one_part,
        F.col("dimension").alias("of_dimension"), F.col("longest").alias("query_longest"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )
    # What is copied to every part is many times its stored size, by which Spark would send it through the driver: hence the merge hints.
    # One bucket per dimension: the longest vectors, which give the first thresholds.
    first = buckets.groupBy("dimension").agg(F.max_by(F.struct("ids", "vectors"), "longest").alias("first"))
    first = stored(first, "first-buckets").select("*", every_part).hint("merge")

    def thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, matrix = _read(row["of_dimension"], row["query_ids"], row["queries"])
                ids, vectors = _read(row["of_dimension"], row["first"]["ids"], row["first"]["vectors"])
                least = np.full(len(query_ids), np.iinfo(np.int64).min)
                for i, query in enumerate(matrix):
                    scores = np.sort(_products(vectors[ids != query_ids[i]], query))
                    if len(scores) >= k:
                        least[i] = scores[-k]
                columns = [[row["of_dimension"]], [row["query_longest"]], [row["query_ids"]], [row["queries"]], [least.tobytes()], [int(least.min())]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.float64(), pa.binary(), pa.binary(), pa.binary(), pa.int64()), strict=True)], names=begun.names)

    begun = T.StructType([*queries.drop("part").schema, T.StructField("thresholds", T.BinaryType()), T.StructField("least", T.LongType())])
    met_first = queries.join(first, (F.col("of_dimension") == F.col("dimension")) & (queries["part"] == first["part"])).drop("dimension", "part")
    started = stored(met_first.mapInArrow(thresholds, begun), "query-thresholds")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, matrix = _read(row["dimension"], row["query_ids"], row["queries"])
                ids, vectors = _read(row["dimension"], row["ids"], row["vectors"])
                hits = search_bucket(matrix, query_ids, np.frombuffer(row["thresholds"], np.int64), vectors, ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*hits, strict=True)] if hits else [pa.array([], pa.int64())] * 3, names=HIT.names)

    may_reach = F.col("query_longest") * F.col("longest") * (1 + SLACK) >= F.col("least")
    dealt, asked = buckets.select("*", one_part), started.select("*", every_part).hint("merge")
    met = asked.join(dealt, (F.col("of_dimension") == F.col("dimension")) & (asked["part"] == dealt["part"]) & may_reach).drop("part")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.mapInArrow(searched, HIT).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
