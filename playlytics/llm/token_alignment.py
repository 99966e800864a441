"""Alignment of two tokenizers over a corpus, with the document count of every linked id pair.

Both tokenizers split the same bytes.  Offsets where a token of each ends cut a text
into groups, and every token of one side is linked to every token of the other in its
group.  The corpus is read twice:

1. Every task aligns its documents and lists its distinct id pairs with the number of
   its documents that hold them.  The distinct pairs of all tasks get a minimal perfect
   hash; each task's list becomes a dense vector of counts indexed by it, and the
   vectors are summed as a tree.
2. The documents are aligned again, and their pairs look up the summed counts.

A table of counts holds at most ``TABLE_PAIRS`` pairs.  When the corpus has more, the
second reading is done once for each table, and the sums are added up.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics.llm.byte_tokens import encoder, tokenizer, vocabulary_file
from playlytics.llm.perfect_hash import PerfectHash
from playlytics.llm.storage import stored

TABLE_PAIRS = 1 << 24  # about 18 bytes each
BLOCK_CHARS = 1 << 20
LIST_PAIRS = 1 << 16
PAIR = 1 << 17  # a pair of ids is one number, a * PAIR + b; no vocabulary has more ids

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
LOOKED_UP = ("n_best", "count_sum")


NO_IDS = np.empty(0, np.uint32)


@dataclass(frozen=True, eq=False)
class PieceVocabulary:
    """A sentencepiece model with the bytes that each piece stands for."""

    model: sentencepiece.SentencePieceProcessor
    piece_bytes: list[bytes]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of " " and each text, or none when the text is empty or their bytes differ from it."""
        found = zip(texts, self.model.encode(texts, num_threads=1), strict=True)
        return [ids if text and b"".join([self.piece_bytes[i] for i in ids]) == b" " + text.encode() else [] for text, ids in found]


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> PieceVocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return PieceVocabulary(
        model, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    )


@lru_cache(maxsize=2)
def piece_lengths(pieces: PieceVocabulary) -> np.ndarray:
    return np.array([len(p) for p in pieces.piece_bytes])


@lru_cache(maxsize=2)
def byte_lengths(vocabulary: str) -> np.ndarray:
    ranks = tokenizer(vocabulary)
    return np.array([len(ranks.decode_single_token_bytes(i)) for i in range(ranks.n_vocab)])


@dataclass(frozen=True)
class Aligned:
    """The tokens of a block of documents, with the group of each; groups never span documents."""

    a: np.ndarray
    b: np.ndarray
    group_of_a: np.ndarray
    group_of_b: np.ndarray
    document_of_group: np.ndarray
    n_documents: int

    def per_document(self, groups: np.ndarray) -> np.ndarray:
        return np.bincount(self.document_of_group[groups], minlength=self.n_documents)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, pair and number of links of every distinct linked pair of a document.

        Equal ids of a group are counted before they are paired, so that a long run of
        one token gives one pair.
        """

        def distinct(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            found, times = np.unique(groups * PAIR + ids, return_counts=True)
            return found // PAIR, found % PAIR, times

        group_a, a, times_a = distinct(self.group_of_a, self.a)
        group_b, b, times_b = distinct(self.group_of_b, self.b)
        partners = np.bincount(group_b, minlength=len(self.document_of_group))
        first = np.cumsum(partners) - partners
        repeats = partners[group_a]
        left = np.repeat(np.arange(len(a)), repeats)
        right = np.arange(len(left)) + np.repeat(first[group_a] - np.cumsum(repeats) + repeats, repeats)
        document, pair, links = self.document_of_group[group_a[left]], a[left] * PAIR + b[right], times_a[left] * times_b[right]
        both = document * PAIR**2 + pair
        order = np.argsort(both)
        starts = np.flatnonzero(np.diff(both[order], prepend=-1))
        first = order[starts]
        return document[first], pair[first], np.add.reduceat(links[order], starts) if len(starts) else links

    def digests(self) -> list[str]:
        """Per document the SHA-256 of its groups as ``a1,a2|b1;a3|b2``; "" without tokens."""
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (self.group_of_a, self.group_of_b))
        written = np.empty(len(self.a) + len(self.b), object)
        sizes_a, sizes_b = (np.bincount(g, minlength=len(self.document_of_group)) for g in (self.group_of_a, self.group_of_b))
        place_a = np.arange(len(self.a)) + (np.cumsum(sizes_b) - sizes_b)[self.group_of_a]
        place_b = np.arange(len(self.b)) + np.cumsum(sizes_a)[self.group_of_b]
        written[place_a] = _names()[self.a + last_a * PAIR]
        written[place_b] = _names()[self.b + last_b * 2 * PAIR]
        ends = np.cumsum(self.per_document(self.group_of_a) + self.per_document(self.group_of_b)).tolist()
        texts = ("".join(written[start:end]) for start, end in zip([0, *ends], ends, strict=False))
        return [hashlib.sha256(text[:-1].encode()).hexdigest() if text else "" for text in texts]


@lru_cache(maxsize=1)
def _names() -> np.ndarray:
    """Every id as text, followed by ``,``, ``|`` or ``;``."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(PAIR)], object)


def align(texts: list[str | None], folder: str) -> Aligned:
    """Align both tokenizations of whole texts."""
    vocabulary = vocabulary_file(folder)
    encode, pieces = encoder(vocabulary, special=False), piece_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    tokens_b = pieces.encode([text or "" for text in texts])
    tokens_a = [encode(" " + text) if ids else NO_IDS for text, ids in zip(texts, tokens_b, strict=True)]
    a, b = np.concatenate(tokens_a).astype(np.int64), np.fromiter(chain.from_iterable(tokens_b), np.int64)
    ends_a, ends_b = np.cumsum(byte_lengths(vocabulary)[a]), np.cumsum(piece_lengths(pieces)[b])
    ends_here = np.zeros((ends_a[-1] if len(a) else 0) + 1, np.int32)
    ends_here[ends_a] = 1
    cut = np.zeros_like(ends_here)
    cut[ends_b] = ends_here[ends_b]
    cuts_before = np.cumsum(cut) - cut
    document = np.repeat(np.arange(len(texts)), [len(ids) for ids in tokens_a])
    group_a, group_b = cuts_before[ends_a], cuts_before[ends_b]
    return Aligned(a, b, group_a, group_b, document[np.diff(group_a, prepend=-1) != 0], len(texts))


def _blocks(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """Rows in blocks of about ``BLOCK_CHARS`` characters; a longer text is a block of its own."""
    for batch in batches:
        texts, first, size = batch["text"].to_pylist(), 0, 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= BLOCK_CHARS or i + 1 == len(texts):
                yield batch.slice(first, i + 1 - first), align(texts[first : i + 1], folder)
                first, size = i + 1, 0


def task_pairs(documents: DataFrame, folder: str) -> DataFrame:
    """Lists of ``pairs`` with the number of ``documents`` of one task that hold each linked."""

    def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, places = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, places, np.concatenate([n for _, n in found]))
        return pairs, counts

    def lists(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pairs, counts = merged(found)
        for i in range(0, len(pairs), LIST_PAIRS):
            yield pa.RecordBatch.from_pydict({"pairs": [pairs[i : i + LIST_PAIRS]], "documents": [counts[i : i + LIST_PAIRS]]})

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, pending = [], 0
        for _, block in _blocks(batches, folder):
            found.append(np.unique(block.pairs()[1], return_counts=True))
            pending += len(found[-1][0])
            if pending > 64 * LIST_PAIRS:
                found = [merged(found)]
                pending = len(found[0][0])
                if pending > 32 * LIST_PAIRS:  # hand over a full list and begin a new one
                    yield from lists(found)
                    found, pending = [], 0
        if found:
            yield from lists(found)

    return documents.select("text").mapInArrow(listed, "pairs array<bigint>, documents array<bigint>")


@dataclass(frozen=True)
class PairCounts:
    """How many documents hold each pair linked, and whether no pair of its first id is in more."""

    number: PerfectHash
    counts: np.ndarray
    best: np.ndarray


def pair_counts(lists: DataFrame, keys: np.ndarray) -> PairCounts:
    """Sum the tasks' lists for the distinct pairs ``keys`` as dense vectors, in a tree."""
    number = PerfectHash(keys)
    if not len(keys):
        return PairCounts(number, np.zeros(0, np.int64), np.zeros(0, bool))
    shared = lists.sparkSession.sparkContext.broadcast(number)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            at = shared.value(batch["pairs"].flatten().to_numpy())
            np.add.at(total, at[at >= 0], batch["documents"].flatten().to_numpy()[at >= 0])
        yield pa.RecordBatch.from_pydict({"vector": [total.tobytes()]})

    vectors = lists.mapInArrow(dense, "vector binary").rdd.map(lambda row: np.frombuffer(row["vector"], np.int64))
    counts = vectors.treeReduce(np.add)
    first = number.keys // PAIR
    highest = np.zeros(first.max() + 1, np.int64)
    np.maximum.at(highest, first, counts)
    return PairCounts(number, counts, counts == highest[first])


def _looked_up(documents: DataFrame, folder: str, table: PairCounts, tables: int, nth: int) -> DataFrame:
    """Align the documents again; sums over the links whose first id belongs to the ``nth`` of ``tables``."""
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _blocks(batches, folder):
            document, pair, links = block.pairs()
            own = pair // PAIR % tables == nth
            at = shared.value.number(pair[own])
            if (at < 0).any():
                raise RuntimeError("the documents changed between the two readings")
            sums = np.zeros((3, len(rows)), np.int64)
            np.add.at(sums[0], document, links)
            np.add.at(sums[1], document[own], links[own] * shared.value.best[at])
            np.add.at(sums[2], document[own], links[own] * shared.value.counts[at])
            groups = np.bincount(block.document_of_group, minlength=len(rows))
            numbers = [block.per_document(block.group_of_a), block.per_document(block.group_of_b), groups, *sums]
            columns = [rows["doc_id"], *map(pa.array, numbers), pa.array(block.digests(), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *COUNTS, *LOOKED_UP, "groups_sha256"])

    rows = documents.select("doc_id", "text")
    counted = [T.StructField(n, T.LongType()) for n in COUNTS + LOOKED_UP]
    return rows.mapInArrow(summed, T.StructType([rows.schema["doc_id"], *counted, T.StructField("groups_sha256", T.StringType())]))


def aligned_documents(documents: DataFrame, folder: str | None = None, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Per document its tokens, groups and links, and what the corpus says about its links.

    ``n_best`` counts the links whose pair is in as many documents as any pair of the
    same first id; ``count_sum`` adds up the document counts over all links.  Null and
    empty texts, and texts whose bytes a tokenizer changes, have no tokens: zeros and a
    blank digest.  Repeated rows give a row each and count as documents each; an empty
    table gives an empty result; other columns are ignored.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    lists = stored(task_pairs(documents, folder), "token-pairs")
    pairs = stored(lists.select(F.explode("pairs").alias("pair")).distinct(), "distinct-token-pairs")
    tables = max(1, -(-pairs.count() // table_pairs))
    parts = []
    for nth in range(tables):
        keys = pairs.where(F.floor(F.col("pair") / PAIR) % tables == nth).toArrow()["pair"].to_numpy()
        parts.append(_looked_up(documents, folder, pair_counts(lists, keys), tables, nth))
    if tables == 1:
        return parts[0]
    # Rows that are alike in all of these are copies, with equal sums in every part.
    alike = ["doc_id", *COUNTS, "groups_sha256"]
    copies = F.count("*") / tables
    sums = reduce(DataFrame.unionByName, parts).groupBy(*alike).agg(
        copies.cast("int").alias("copies"), *(F.expr(f"sum({c}) div (count(*) div {tables})").alias(c) for c in LOOKED_UP)
    )
    each = sums.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return each.select("doc_id", *COUNTS, *LOOKED_UP, "groups_sha256")
