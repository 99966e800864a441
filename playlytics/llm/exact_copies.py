"""Groups of equal texts, from an index of live digests that takes insertions and deletions.

Texts are compared by the SHA-256 of what is left without white space.  A task indexes
its digests in a cuckoo filter: a short fingerprint in one of two buckets says at once
that a digest is new, and a hit is verified against the whole digest kept for that place.

Tasks first index their own rows, so that a text copied a million times is one row per
task before the shuffle.  The digests then meet by value in as many tasks as their number
asks for.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.storage import stored

KEYS_PER_TASK = 1 << 19  # about 300 bytes each in a task
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SLOTS = 4  # places in a bucket
MOST_MOVES = 200  # fingerprints moved for one insertion before the filter grows


@dataclass
class LiveText:
    """What the index keeps about one digest: its live copies and the one that stays."""

    digest: bytes
    copies: int
    best: tuple | None  # fewest first: -characters, no id, id, row; None once that document is deleted


class DigestIndex:
    """A cuckoo filter over live digests, with the texts' entries kept by place."""

    def __init__(self, buckets: int = 1 << 10):
        self._clear(buckets)
        self.moves = random.Random(7)

    def _clear(self, buckets: int) -> None:
        self.buckets, self.size = buckets, 0
        self.fingerprints = bytearray(buckets * SLOTS)
        self.entries: list[LiveText | None] = [None] * (buckets * SLOTS)

    def _other(self, bucket: int, fingerprint: int) -> int:
        """The second bucket of a fingerprint; applied twice, it leads back."""
        return bucket ^ (fingerprint * 0x5BD1E995 & self.buckets - 1)

    def _place(self, digest: bytes) -> int:
        fingerprint = digest[0] or 1
        bucket = int.from_bytes(digest[1:9], "little") & self.buckets - 1
        for start in (bucket * SLOTS, self._other(bucket, fingerprint) * SLOTS):
            at = self.fingerprints.find(fingerprint, start, start + SLOTS)
            while at >= 0:
                if self.entries[at].digest == digest:  # a hit counts only if the kept digest is the same
                    return at
                at = self.fingerprints.find(fingerprint, at + 1, start + SLOTS)
        return -1

    def get(self, digest: bytes) -> LiveText | None:
        at = self._place(digest)
        return self.entries[at] if at >= 0 else None

    def insert(self, entry: LiveText) -> None:
        """Add a digest that isn't in the index."""
        fingerprint = entry.digest[0] or 1
        bucket = int.from_bytes(entry.digest[1:9], "little") & self.buckets - 1
        for _ in range(MOST_MOVES):
            for start in (bucket * SLOTS, self._other(bucket, fingerprint) * SLOTS):
                at = self.fingerprints.find(0, start, start + SLOTS)
                if at >= 0:
                    self.fingerprints[at], self.entries[at] = fingerprint, entry
                    self.size += 1
                    return
            at = start + self.moves.randrange(SLOTS)
            bucket = start // SLOTS
            fingerprint, self.fingerprints[at] = self.fingerprints[at], fingerprint
            entry, self.entries[at] = self.entries[at], entry
        waiting = [*self.live(), entry]
        self._clear(self.buckets * 2)
        for kept in waiting:
            self.insert(kept)

    def delete(self, digest: bytes) -> None:
        at = self._place(digest)
        self.fingerprints[at], self.entries[at] = 0, None
        self.size -= 1

    def live(self) -> Iterator[LiveText]:
        return (entry for entry in self.entries if entry is not None)


COLUMNS = ("digest", "copies", "n_chars", "doc_id", "row")
CHANGE = "digest binary, copies bigint, n_chars bigint, doc_id bigint, row bigint"


def _indexed(batches: Iterator[pa.RecordBatch], most_keys: float = float("inf")) -> Iterator[pa.RecordBatch]:
    """Apply changes in order and hand over the live digests; negative copies are deletions.

    With ``most_keys`` the index is handed over and begun anew whenever it is full.
    """
    index = DigestIndex()

    def handed_over() -> Iterator[pa.RecordBatch]:
        rows = list(index.live())
        for i in range(0, len(rows), 1 << 14):
            part = rows[i : i + (1 << 14)]
            best = [e.best or (None, None, None, None) for e in part]
            columns = [
                pa.array([e.digest for e in part], pa.binary()),
                pa.array([e.copies for e in part], pa.int64()),
                pa.array([None if b[0] is None else -b[0] for b in best], pa.int64()),
                pa.array([b[2] if b[1] is False else None for b in best], pa.int64()),
                pa.array([b[3] for b in best], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=COLUMNS)

    for batch in batches:
        for digest, copies, n_chars, doc_id, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            best = None if n_chars is None else (-n_chars, doc_id is None, doc_id or 0, row)
            known = index.get(digest)
            if known is None:
                if copies > 0:
                    index.insert(LiveText(digest, copies, best))
            else:
                known.copies += copies
                if known.copies <= 0:
                    index.delete(digest)
                elif copies < 0:
                    known.best = None if known.best and known.best[1:3] == best[1:3] else known.best
                elif known.best and best:
                    known.best = min(known.best, best)
        if index.size >= most_keys:
            yield from handed_over()
            index = DigestIndex()
    yield from handed_over()


def text_digests(documents: DataFrame) -> DataFrame:
    """``row, doc_id, n_chars, digest`` of every document; texts that differ in white space alone share a digest."""
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256))
    return documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.length(text).cast("bigint").alias("n_chars"),
        digest.alias("digest"),
    )


def _task_texts(digests: DataFrame) -> DataFrame:
    """What every task finds among its own rows; a full index is handed over and begun anew."""
    single = digests.withColumn("copies", F.lit(1).cast("bigint")).select(*COLUMNS)
    return single.mapInArrow(partial(_indexed, most_keys=KEYS_PER_TASK), CHANGE)


def _dealt(changes: DataFrame, rows: int) -> DataFrame:
    """Bring equal digests together, about ``KEYS_PER_TASK`` in a task at most."""
    at_least = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return changes.repartition(max(at_least, rows // KEYS_PER_TASK + 1), "digest")


def live_texts(digests: DataFrame) -> DataFrame:
    """The index of stored ``text_digests``: per text its copies and the document that stays."""
    return _dealt(_task_texts(digests), digests.count()).mapInArrow(_indexed, CHANGE)


def update_live_texts(index: DataFrame, removed: DataFrame, added: DataFrame, remaining: DataFrame) -> DataFrame:
    """The index after documents went and others came; the last three are ``text_digests``.

    Where the document that stays was removed, another is chosen among the
    ``remaining`` ones, which are all documents after the change.
    """
    gone = _task_texts(removed).withColumn("copies", -F.col("copies"))
    steps = [rows.withColumn("step", F.lit(i)) for i, rows in enumerate((index, gone, _task_texts(added)))]
    in_order = _dealt(reduce(DataFrame.unionByName, steps), index.count() + added.count()).sortWithinPartitions("step")
    changed = stored(in_order.select(*COLUMNS).mapInArrow(_indexed, CHANGE), "live-texts")
    vacant = changed.where("n_chars IS NULL").select("digest", "copies")
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    chosen = remaining.join(vacant, "digest").groupBy("digest", "copies").agg(F.min_by(F.struct("n_chars", "doc_id", "row"), order).alias("best"))
    return changed.where("n_chars IS NOT NULL").unionByName(chosen.select("digest", "copies", "best.*"))


def exact_copy_groups(documents: DataFrame) -> DataFrame:
    """Every document with its group of equal texts and whether it is the one that stays.

    Columns ``doc_id, keep_id, group_size, kept, text_sha256``.  The longest original
    text stays, then the smallest ``doc_id``; rows without an id come last.  A null text
    is empty.  Of repeated rows one is kept.  Other columns are ignored, and an empty
    table gives an empty result.
    """
    digests = stored(text_digests(documents), "text-digests")
    groups = stored(live_texts(digests).where("copies > 1"), "copied-texts").select(
        "digest", "copies", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row")
    )
    alone = F.col("copies").isNull()
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("bigint")).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
