"""Packing tokenised documents into training sequences of a fixed length.

Only the counts of piece lengths matter for a good packing, and there are at
most ``capacity`` of them at any corpus size, so the plan is made on the driver
from one small table:

1. Dominance reduction after Martello and Toth: a longest piece is fixed together
   with a partner for good when no other filling of its sequence can be better,
   because the two fill it exactly or because no two pieces fit beside the first.
   Whole classes of equal pieces are fixed at once, and the instance shrinks.
2. Best fit places what remains, longest first, into the sequence with the least
   room that still takes the piece.

The plan says which pieces of a length go where; pieces find their place by their
number among all pieces of that length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics.llm.byte_tokens import encoder, vocabulary_file
from playlytics.llm.storage import stored

END_OF_DOCUMENT = 2

PIECE = [
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("nth", T.LongType()),
]


ARROW_TYPES = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "part": pa.int32(), "nth": pa.int64()}


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """Tokenise every whole text and cut it: doc_id, piece, start, length, ids, part, nth.

    A document is its ids and the end id; a null text is empty.  Only documents
    over ``capacity`` are cut, into full pieces behind a first one that holds the
    rest.  ``ids`` are little-endian unsigned 32-bit numbers.  ``nth`` numbers the
    pieces of one length within the task ``part``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(vocabulary, special=True), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part_of_batch, rows, owners = batch.slice(first, 256), [], []
                for i, text in enumerate(part_of_batch["text"]):
                    ids = np.append(encode(text.as_py() or ""), END_OF_DOCUMENT).astype("<u4")
                    start, piece = 0, 0
                    while start < len(ids):
                        length = (len(ids) - start - 1) % capacity + 1 if not start else capacity
                        rows.append((piece, start, length, ids[start : start + length].tobytes(), part, seen[length]))
                        owners.append(i)
                        seen[length] += 1
                        start, piece = start + length, piece + 1
                columns = [pa.array(c, ARROW_TYPES[f.name]) for c, f in zip(zip(*rows, strict=True), PIECE, strict=True)]
                yield pa.RecordBatch.from_arrays([part_of_batch["doc_id"].take(pa.array(owners)), *columns], names=["doc_id", *[f.name for f in PIECE]])

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(cut, T.StructType([texts.schema["doc_id"], *PIECE]))


@dataclass(frozen=True)
class Pattern:
    """``times`` sequences that each hold ``items``: (length, copies) in order of place."""

    items: tuple[tuple[int, int], ...]
    times: int


def reduce_dominated(counts: dict[int, int], capacity: int) -> tuple[list[Pattern], dict[int, int]]:
    """Fix the fillings that no other can beat; returns them and the counts left over."""
    left, fixed = {k: n for k, n in counts.items() if n}, []

    def fix(times: int, *lengths: int) -> None:
        fixed.append(Pattern(tuple((k, lengths.count(k)) for k in dict.fromkeys(lengths)), times))
        for k in lengths:
            left[k] -= times
            if not left[k]:
                del left[k]

    changed = True
    while changed:
        changed = False
        for long in sorted(left, reverse=True):
            if long not in left:
                continue
            room = capacity - long
            left[long] -= 1  # a partner of the same length must be another piece
            others = sorted(k for k, n in left.items() if n)
            left[long] += 1
            fitting = [k for k in others if k <= room]
            if not fitting:
                fix(left[long], long)
            else:
                partner = fitting[-1]
                two_least = others[0] + (others[0] if left[others[0]] - (others[0] == long) > 1 else others[1] if len(others) > 1 else capacity)
                if partner != room and two_least <= room:
                    continue
                fix(left[long] // 2 if partner == long else min(left[long], left[partner]), long, partner)
            changed = True
    return fixed, left


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Place pieces, longest first, where the least room is left that takes them."""
    open_by_room: dict[int, list[Pattern]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        todo = counts[length]
        while todo:
            room = min((r for r, patterns in open_by_room.items() if r >= length and patterns), default=None)
            at = open_by_room[room].pop() if room else Pattern((), todo)
            room = room or capacity
            copies = min(room // length, todo)
            times = min(at.times, todo // copies)
            if times < at.times and at.items:
                open_by_room[room].append(Pattern(at.items, at.times - times))
            open_by_room[room - copies * length].append(Pattern((*at.items, (length, copies)), times))
            todo -= copies * times
    return [p for patterns in open_by_room.values() for p in patterns]


def _places(patterns: list[Pattern]) -> dict[int, np.ndarray]:
    """Per length: first number, copies, first sequence and offset of each run of pieces."""
    runs, used, sequence = defaultdict(list), defaultdict(int), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.items:
            runs[length].append((used[length], copies, sequence, offset))
            used[length] += copies * pattern.times
            offset += copies * length
        sequence += pattern.times
    return {length: np.array(r, np.int64).T for length, r in runs.items()}


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with ``length``, ``part`` and ``nth``.

    Sequences hold at most ``capacity`` tokens, and offsets leave no gap.
    """
    classes = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in classes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``capacity`` rows
    fixed, rest = reduce_dominated(counts, capacity)
    places = _places(fixed + best_fit(rest, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(classes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "piece-offsets")
    ranked = pieces.join(before, ["length", "part"]).withColumn("number", F.col("before") + F.col("nth")).drop("before", "part", "nth")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = batch["length"].to_numpy(), batch["number"].to_numpy()
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for length in np.unique(lengths):
                own = lengths == length
                first, copies, first_sequence, first_offset = places[int(length)]
                run = np.searchsorted(first, numbers[own], "right") - 1
                within = numbers[own] - first[run]
                sequence[own] = first_sequence[run] + within // copies[run]
                offset[own] = first_offset[run] + within % copies[run] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = T.StructType([*ranked.schema.fields[:-1], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(placed, schema)


def packed_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Pack every document: doc_id, piece, start, length, ids_crc32, sequence_id, offset, and ``ids`` on request.

    Null and empty texts are one end id; repeated rows are packed each; an empty
    table gives an empty result.
    """
    pieces = token_pieces(documents, vocabulary or vocabulary_file(), capacity).withColumn("ids_crc32", F.crc32("ids"))
    packed = pack_pieces(stored(pieces if with_ids else pieces.drop("ids"), "token-pieces"), capacity)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)


def training_sequences(pieces: DataFrame) -> DataFrame:
    """Join packed pieces that still carry ``ids``: one row ``sequence_id``, ``ids`` per sequence."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(in_order["ids"], F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))
