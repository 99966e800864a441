"""Mixing a corpus to target weights by iterative proportional fitting.

Token counts are summed per cell of source, language and topic.  Raking scales
the cells in turn until their sums per source, per language and per topic match
the target shares of the tokens to keep.  The scale of a cell is the chance that
one of its documents is kept; it cannot exceed one, so a source too small for its
target is kept whole.  By default the targets are shares of all tokens, so only
values over their share lose documents; every row tells the shares reached.

Topics come from clusters of hashed word counts.  Their centres are fitted over all
documents: one reading of the texts leaves a short vector of whole numbers for each,
and every further pass reads only these.  All sums are exact, so a document has the
same topic however the work is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics.llm.storage import stored
from playlytics.llm.text_blocks import IS_SPACE, counts_between, text_blocks, word_starts

DIMENSIONS = ("source", "lang", "topic")
SHARES = tuple(f"{name}_share" for name in DIMENSIONS)
BUCKETS = 128
CENTRE_LENGTH = 4096  # centres are whole numbers too, so that products with them are exact


@dataclass(frozen=True)
class TopicFit:
    """Number of topics, and the most passes over all documents to fit their centres with."""

    topics: int = 8
    passes: int = 10


@dataclass(frozen=True)
class MixTargets:
    """Target share of a value: its present share to this power, scaled to sum to one.

    1 keeps the present shares and 0 makes all values equal.
    """

    source: float = 0.7
    lang: float = 0.9
    topic: float = 0.9


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    base = 0x9E3779B97F4A7C15
    both = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of every whole word; it depends on the word's bytes alone.

    The bytes are digits of one long number, blanks counting nothing.  A word is the
    difference of two running sums, moved back to the first place.
    """
    powers, inverses = _powers(1 << max(len(data), 1).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(np.where(IS_SPACE[data], 0, data).astype(np.uint64) * powers[: len(data)])])
    words = np.diff(sums[np.append(starts, len(data))]) * inverses[starts]
    return words ^ (words >> np.uint64(29))


def word_vectors(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed word counts per text, as a vector of length 255 rounded to whole numbers."""
    starts = word_starts(data, bounds)
    bucket = (word_hashes(data, starts) % np.uint64(BUCKETS)).astype(np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), counts_between(starts, bounds))
    counts = np.sqrt(np.bincount(owner * BUCKETS + bucket, minlength=(len(bounds) - 1) * BUCKETS).reshape(-1, BUCKETS))
    return scaled(counts, 255).astype(np.uint8)


def scaled(vectors: np.ndarray, length: int) -> np.ndarray:
    """The vectors brought to one length and rounded; zeros stay."""
    return np.rint(length * vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the centre with the smallest angle to each vector; the first of equals."""
    return np.argmax(vectors.astype(float) @ centres.T, 1)


def _texts(documents: DataFrame) -> DataFrame:
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    return documents.select(row, F.encode("text", "UTF-8").alias("text"))


def word_profiles(documents: DataFrame) -> DataFrame:
    """Source, lang, ``tokens`` (words parted by white space) and word ``vector`` of every document."""

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in text_blocks(batch):
                vectors = pa.array([v.tobytes() for v in word_vectors(data, bounds)], pa.binary())
                tokens = pa.array(counts_between(word_starts(data, bounds), bounds), pa.int64())
                yield pa.RecordBatch.from_arrays([part["source"], part["lang"], tokens, vectors], names=["source", "lang", "tokens", "vector"])

    texts = documents.select("source", "lang", F.encode("text", "UTF-8").alias("text"))
    made = [T.StructField("tokens", T.LongType()), T.StructField("vector", T.BinaryType())]
    return texts.mapInArrow(profiled, T.StructType([texts.schema["source"], texts.schema["lang"], *made]))


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BUCKETS)


def fit_topics(profiles: DataFrame, fit: TopicFit = TopicFit()) -> np.ndarray:
    """Topic centres of all ``profiles`` with words, by spherical k-means.

    The vectors fall into as many classes by their hash as there are topics, and the
    first of each class is a centre to begin with, so no two begin alike.
    """
    worded, code = profiles.where("tokens > 0").select("vector"), F.xxhash64("vector")
    first = worded.groupBy(F.pmod(code, F.lit(fit.topics)).alias("class")).agg(F.min_by("vector", F.struct(code, "vector")).alias("vector"))
    found = [r["vector"] for r in first.orderBy("class").collect()]
    if not found:
        return np.zeros((1, BUCKETS))
    centres = scaled(_vectors(pa.array(found, pa.binary())).astype(float), CENTRE_LENGTH)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sum of the task's vectors at each centre, one row per number in it."""
        sums = np.zeros(centres.shape, np.int64)
        for batch in batches:
            vectors = _vectors(batch["vector"])
            sums += (np.arange(len(centres))[:, None] == nearest_centres(vectors, centres)).astype(float).dot(vectors).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size), pa.int32()), pa.array(sums.ravel(), pa.int64())], names=["place", "total"])

    for _ in range(fit.passes):
        totals = worded.mapInArrow(summed, "place int, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
        sums = np.zeros(centres.size)
        sums[[r["place"] for r in totals]] = [r["total"] for r in totals]
        sums = sums.reshape(centres.shape)
        moved = np.where(sums.any(1, keepdims=True), scaled(sums, CENTRE_LENGTH), centres)
        if (moved == centres).all():
            break
        centres = moved
    return centres


def topic_tokens(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """Tokens per cell: source, lang, topic, tokens."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = pa.array(nearest_centres(_vectors(batch["vector"]), centres), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["source"], batch["lang"], topic, batch["tokens"]], names=["source", "lang", "topic", "tokens"])

    schema = T.StructType([profiles.schema["source"], profiles.schema["lang"], T.StructField("topic", T.IntegerType()), T.StructField("tokens", T.LongType())])
    return profiles.mapInArrow(assigned, schema).groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens"))


def with_topics(documents: DataFrame, centres: np.ndarray) -> DataFrame:
    """Every row as a struct ``document``, its ``topic`` number and its ``tokens`` (words parted by white space)."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in text_blocks(batch):
                topic = nearest_centres(word_vectors(data, bounds), centres)
                tokens = counts_between(word_starts(data, bounds), bounds)
                yield pa.RecordBatch.from_arrays([part["document"], pa.array(topic, pa.int32()), pa.array(tokens, pa.int64())], names=["document", "topic", "tokens"])

    texts = _texts(documents)
    return texts.mapInArrow(assigned, T.StructType([texts.schema["document"], T.StructField("topic", T.IntegerType()), T.StructField("tokens", T.LongType())]))


def rake(
    tokens: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], keep: float = 0.5, rounds: int = 300, tolerance: float = 1e-6
) -> np.ndarray:
    """Chance per cell so that the kept tokens meet the target shares of every grouping.

    ``groups`` number each cell's group per dimension; ``targets`` are shares that
    sum to one, of the share ``keep`` of all tokens.  Stops when no chance moves by
    more than ``tolerance`` in a round.  Where not all targets can be met, no group
    ends above its own.
    """
    chance, wanted = np.full(len(tokens), keep), keep * tokens.sum()
    for _ in range(rounds):
        before = chance
        for group, target in zip(groups, targets, strict=True):
            now = np.bincount(group, tokens * chance, len(target)) / wanted
            chance = np.minimum(1.0, chance * np.divide(target, now, out=np.zeros_like(target), where=now > 0)[group])
        if np.abs(chance - before).max() < tolerance:
            break
    for group, target in zip(groups, targets, strict=True):  # later groupings may have raised what earlier ones thinned
        now = np.bincount(group, tokens * chance, len(target)) / wanted
        chance = chance * np.minimum(1.0, np.divide(target, now, out=np.ones_like(target), where=now > 0))[group]
    return chance


def keep_chances(cells: list[tuple], targets: MixTargets, explicit: dict[str, dict] | None = None, keep: float | None = None) -> list[float]:
    """Chance to keep a document of each cell (source, lang, topic, tokens).

    Without ``keep`` the budget is all tokens, or with ``explicit`` shares the
    most tokens with which the scarcest of their values still reaches its share.
    """
    tokens = np.array([c[3] for c in cells], float)
    if not tokens.sum():
        return [1.0] * len(cells)
    groups, shares, budget = [], [], 1.0
    for i, name in enumerate(DIMENSIONS):
        values = sorted({c[i] for c in cells}, key=lambda v: (v is not None, v if v is not None else 0))
        number = {v: k for k, v in enumerate(values)}
        group = np.array([number[c[i]] for c in cells])
        present = np.bincount(group, tokens, len(values)) / tokens.sum()
        if explicit and name in explicit:
            wanted = np.array([explicit[name].get(v, 0.0) for v in values])
            asked = (wanted > 0) & (present > 0)
            budget = min(budget, (present[asked] / wanted[asked]).min(initial=1.0) * wanted[asked].sum())
        else:
            wanted = np.where(present > 0, np.maximum(present, 1e-300) ** getattr(targets, name), 0.0)
        groups.append(group)
        shares.append(wanted / wanted.sum())
    return list(np.where(tokens > 0, rake(tokens, groups, shares, budget if keep is None else keep), 1.0))


def reached_shares(cells: list[tuple], chances: list[float]) -> list[tuple[float, ...]]:
    """Share of the kept tokens that each cell's source, language and topic have."""
    kept = np.array([c[3] for c in cells], float) * np.array(chances)
    shares = []
    for i in range(len(DIMENSIONS)):
        number = {v: k for k, v in enumerate({c[i] for c in cells})}
        group = np.array([number[c[i]] for c in cells], int)
        shares.append((np.bincount(group, kept) / max(kept.sum(), 1e-300))[group].tolist())
    return list(zip(*shares, strict=True))


def rake_large_table(
    cells: DataFrame, targets: MixTargets, explicit: dict[str, dict] | None = None, keep: float | None = None, rounds: int = 300, tolerance: float = 1e-6
) -> DataFrame:
    """``keep_chances`` and ``reached_shares`` for any number of cells, as a table: source, lang, topic, chance and shares.

    Every step sums the kept tokens per value in Spark and scales the cells by it.
    """
    explicit, total = explicit or {}, cells.agg(F.sum("tokens")).first()[0] or 0
    cells, budget = cells.withColumn("chance", F.lit(1.0)), 1.0

    def summed(rows: DataFrame, name: str, whole: float) -> DataFrame:
        """Every cell with ``now``, the share of the kept tokens that its value of ``name`` has."""
        now = rows.groupBy(F.col(name).alias("value")).agg((F.sum(F.col("tokens") * F.col("chance")) / F.lit(whole)).alias("now"))
        return rows.join(now, F.col(name).eqNullSafe(F.col("value"))).drop("value")

    if total:
        for name in DIMENSIONS:
            shares = cells.groupBy(name).agg((F.sum("tokens") / F.lit(float(total))).alias("present"))
            if name in explicit:
                asked = cells.sparkSession.createDataFrame(list(explicit[name].items()), T.StructType([T.StructField("value", cells.schema[name].dataType), T.StructField("wanted", T.DoubleType())]))
                shares = shares.join(asked, F.col(name).eqNullSafe(F.col("value")), "left").select(name, "present", F.coalesce("wanted", F.lit(0.0)).alias("wanted"))
                scarcest, reachable = shares.where("wanted > 0 AND present > 0").agg(F.min(F.col("present") / F.col("wanted")), F.sum("wanted")).first()
                budget = min(budget, min(scarcest or 1.0, 1.0) * (reachable or 0.0))
            else:
                shares = shares.withColumn("wanted", F.pow("present", F.lit(getattr(targets, name))))
            shares = stored(shares, "mix-targets")
            scale = shares.agg(F.sum("wanted")).first()[0]
            named = shares.select(F.col(name).alias("value"), (F.col("wanted") / F.lit(scale)).alias(f"{name}_target"))
            cells = cells.join(named, F.col(name).eqNullSafe(F.col("value"))).drop("value")
        budget = budget if keep is None else keep
        cells = stored(cells.withColumn("chance", F.lit(float(budget))), "mix-cells")
        for step in range(rounds + 1):
            before = cells.withColumn("before", F.col("chance"))
            for name in DIMENSIONS:
                part = summed(before, name, budget * total)
                factor = F.when(F.col("now") > 0, F.col(f"{name}_target") / F.col("now"))
                if step < rounds:
                    scaled = F.least(F.lit(1.0), F.col("chance") * F.coalesce(factor, F.lit(0.0)))
                else:  # later groupings may have raised what earlier ones thinned
                    scaled = F.col("chance") * F.least(F.lit(1.0), F.coalesce(factor, F.lit(1.0)))
                before = part.withColumn("chance", scaled).drop("now")
            moved = stored(before, "mix-cells")
            if step < rounds and moved.agg(F.max(F.abs(F.col("chance") - F.col("before")))).first()[0] < tolerance:
                rounds = step + 1
            cells = moved.drop("before")
            if step >= rounds:
                break
        cells = cells.withColumn("chance", F.when(F.col("tokens") > 0, F.col("chance")).otherwise(1.0))
    kept = max(cells.agg(F.sum(F.col("tokens") * F.col("chance"))).first()[0] or 0.0, 1e-300)
    for name in DIMENSIONS:
        cells = summed(cells, name, kept).withColumnRenamed("now", f"{name}_share")
    return cells.select(*DIMENSIONS, "chance", *SHARES)


def chance_number(keys: list[Column], seed: int = 0) -> Column:
    """A number from 0 up to 1 that depends on the keys and the seed alone."""
    return F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))


def mix_documents(
    documents: DataFrame,
    targets: MixTargets = MixTargets(),
    explicit: dict[str, dict] | None = None,
    topics: TopicFit = TopicFit(),
    keep: float | None = None,
    seed: int = 0,
    driver_cells: int = 1_000_000,
) -> DataFrame:
    """Sample ``documents`` to the target mix: struct ``document``, ``topic``, ``tokens``, ``chance``
    and the shares reached, ``source_share``, ``lang_share`` and ``topic_share``.

    ``explicit`` gives target shares per value for a dimension, instead of the
    powers in ``targets``.  ``keep`` sets a smaller budget, as a share of all
    tokens (see ``keep_chances``).  A null source or language is a value of its own.
    Repeated rows are kept or left together; rows without words stay.  Up to
    ``driver_cells`` cells are raked on the driver, more of them in Spark, with the
    same result.
    """
    profiles = stored(word_profiles(documents), "word-profiles")
    centres = fit_topics(profiles, topics)
    placed = with_topics(documents, centres)
    sums = stored(topic_tokens(profiles, centres), "mix-sums")
    if sums.count() > driver_cells:
        table = rake_large_table(sums, targets, explicit, keep)
    else:
        cells = [tuple(r) for r in sums.collect()]
        chances = keep_chances(cells, targets, explicit, keep)
        rows = [(*c[:3], float(p), *reached) for c, p, reached in zip(cells, chances, reached_shares(cells, chances), strict=True)]
        table = documents.sparkSession.createDataFrame(rows, T.StructType([*sums.schema.fields[:3], *[T.StructField(c, T.DoubleType()) for c in ("chance", *SHARES)]]))
    table = stored(table.withColumnRenamed("topic", "of_topic"), "mix-chances")  # of known size, mostly small
    same = F.col("document.source").eqNullSafe(F.col("source")) & F.col("document.lang").eqNullSafe(F.col("lang")) & (F.col("topic") == F.col("of_topic"))
    number = chance_number([F.col("document.doc_id"), F.col("document.text")], seed)  # the text parts rows without a doc_id
    return placed.join(table, same).where(number < F.col("chance")).select("document", "topic", "tokens", "chance", *SHARES)
