"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits; a bit is set when over half of the text's word
shingles have it set in their hash.  Two fingerprints are linked when they differ
in at most two bits, and linked documents form a group.

Candidates come from seven tables of masked fingerprints.  Bit ``i`` carries the
three-bit number ``i mod 8``, and mask ``v`` (1 to 7) keeps the bits whose number
shares an odd count of ones with ``v``.  For any two differing bits some ``v`` is
orthogonal to both numbers, so that mask hides both differences: every linked
pair meets in at least one table.

Candidates are then checked exactly without comparing all pairs of a bucket.
Fingerprints within two bits of each other have a common neighbour within one
bit, so each candidate is listed under itself and its 64 one-bit neighbours;
those listed under the same value are linked.  At most 65 fingerprints can share
a value, however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics.llm.storage import stored
from playlytics.operators.graph import component_labels

SEED = 42
BITS = 64
MASKS = tuple(sum(1 << i for i in range(BITS) if ((i % 8) & v).bit_count() % 2) for v in range(1, 8))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed number; A-Z are lower-cased; no words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist(), strict=False)])
    octets = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(octets), 1 << 16):
        ones += np.unpackbits(octets[i : i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(octets)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    texts = documents.select("doc_id", F.encode("text", "UTF-8").alias("text"))
    return texts.mapInArrow(hashed, T.StructType([texts.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all of the distinct ``fingerprint`` values within two bits."""
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("key")) for i, m in enumerate(MASKS)]))
    masked = prints.select("fingerprint", tables.alias("t")).select("fingerprint", "t.mask", "t.key")
    shared = stored(masked.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1").select("mask", "key"), "simhash-buckets")
    candidates = masked.join(shared, ["mask", "key"], "left_semi").select("fingerprint").distinct()
    near = F.explode(F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(_signed(1 << i)) for i in range(BITS)]))
    return (
        candidates.select("fingerprint", near.alias("near"))
        .groupBy("near")
        .agg(F.collect_set("fingerprint").alias("members"))  # at most 65
        .where(F.size("members") > 1)
        .select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
        .where("a <> b")
        .distinct()
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group every row of ``documents``: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id reachable over links of at most two
    differing bits, the row's own included.  Texts without words have fingerprint
    zero and are linked like any other; a null doc_id counts only when a group
    has no other; an empty table gives an empty result.
    """
    prints = stored(fingerprints(documents, shingle_words), "simhash-prints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "simhash-distinct")
    labels = component_labels(linked_fingerprints(distinct), lambda links: stored(links, "simhash-links"))
    labelled = stored(
        distinct.join(labels, distinct["fingerprint"] == labels["node"], "left").select("fingerprint", "first_doc", F.coalesce("label", "fingerprint").alias("label")),
        "simhash-labels",
    )
    smallest = labelled.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    groups = stored(labelled.join(stored(smallest, "simhash-components"), "label").select("fingerprint", "component_id"), "simhash-groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row of every near-duplicate group of ``documents``: the one with the smallest doc_id.

    Rows without a doc_id stay only where no row of their group has one.  Of rows
    that share a doc_id the text's hash decides, and of wholly repeated rows one
    stays.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    named = documents.select(row, "text", place.alias("doc_id"))
    first = near_duplicate_groups(named, shingle_words).where("doc_id = component_id")
    # Stored, so that Spark knows their sizes and moves no texts while they are small.
    kept = stored(first.groupBy("doc_id").agg(F.count("*").alias("copies")), "simhash-kept")
    repeated = stored(kept.where("copies > 1"), "simhash-repeated")
    rows = named.select("document", "doc_id")
    once = rows.join(kept.where("copies = 1"), "doc_id", "left_semi")
    one_of_many = rows.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.union(one_of_many).select("document.*")
