"""Removal of text that already stands earlier in the corpus, by sorted suffixes.

A byte is removed when a string of 100 bytes that covers it also starts earlier: in
a document with a smaller id, or earlier in the same one.

Sorting every suffix of a corpus would move each text a hundred times.  Instead each
text is cut into pieces at anchors.  The anchor of a 100-byte string is the place in
it where a hash of 32 bytes is lowest, so equal strings have equal anchors wherever
they stand.  Neighbouring strings with one anchor form a piece, and only names of
pieces are sorted over the corpus:

* a piece with the same name as an earlier one repeats it whole;
* where different pieces share an anchor, a repeat begins or ends, and the suffixes of
  these few pieces are compared byte by byte, by deep-shallow sorting.

Names are sorted in ranges that include the place of the piece, so copies of one
passage spread over many tasks.  Where very many different pieces share an anchor, as
around a passage of a third of all documents, they are first cut into their single
strings, which are then sorted in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics.llm.storage import stored
from playlytics.llm.suffix_sort import sorted_classes
from playlytics.llm.text_blocks import text_blocks

SPAN = 100
GRAM = 32
CHUNK_BYTES = 8 << 20
CROWD = 1 << 15  # more pieces than this at one anchor are not compared in one task

MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]  # odd hash multipliers

PIECES = "anchor long, name long, doc_id long, start long, reach long"
MARKS = "anchor long, doc_id long, start long, reach long, whole boolean"
SPANS = "doc_id long, start long, reach long"


def _scrambled(h: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * multiplier
    return h ^ (h >> np.uint64(29))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes at every position, joined from hashes of half the width."""
    h, width, factor = _scrambled(data.astype(np.uint64) + np.uint64(1), MIX[0]), 1, int(MIX[1])
    while width < GRAM:
        h = h[:-width] * np.uint64(factor) + h[width:]
        width, factor = 2 * width, factor * factor * 5 % (1 << 64)
    return _scrambled(h, MIX[2])


def lowest_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """Position of the first lowest value in every window of ``size`` values."""
    lowest, where, width = values, np.arange(len(values)), 1
    while width < size:
        step = min(width, size - width)
        later = lowest[step:] < lowest[:-step]
        where = np.where(later, where[step:], where[:-step])
        lowest = values[where]
        width += step
    return where


def string_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where a string of ``SPAN`` bytes begins that lies within one text."""
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.flatnonzero(np.diff(bounds) >= SPAN)
    np.add.at(inside, bounds[long], 1)
    np.add.at(inside, bounds[long + 1] - SPAN + 1, -1)
    return np.flatnonzero(np.cumsum(inside) > 0)


def content_names(name: np.ndarray, hashes: np.ndarray, start: np.ndarray, reach: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """``name`` mixed with the content from ``start`` to ``reach``, given the gram hashes of the data."""
    for step in range(0, 2 * SPAN - GRAM, GRAM):  # grams side by side, the last one flush with the end
        name = _scrambled(name ^ hashes[np.minimum(start + step, reach - GRAM)], multiplier)
    return name.view(np.int64)


def cut_pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of the texts between ``bounds``: text number, start, reach, anchor hash and name."""
    strings = string_starts(data, bounds)
    if not len(strings):
        return (np.zeros(0, np.int64),) * 5
    hashes = gram_hashes(data)
    anchors = lowest_in_window(hashes, SPAN - GRAM + 1)[strings]
    first = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(strings, prepend=-2) != 1))
    start, reach = strings[first], strings[np.append(first[1:], len(strings)) - 1] + SPAN
    anchor = anchors[first]
    name = content_names(((reach - start) * 256 + anchor - start).astype(np.uint64), hashes, start, reach, MIX[3])
    owner = np.searchsorted(bounds, start, "right") - 1
    return owner, start - bounds[owner], reach - bounds[owner], hashes[anchor].view(np.int64), name


def _batch(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def text_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, bounds in text_blocks(batch):
            owner, start, reach, anchor, name = cut_pieces(data, bounds)
            if len(owner):
                yield _batch([anchor, name, part["doc_id"].to_numpy()[owner], start, reach], ["anchor", "name", "doc_id", "start", "reach"])


def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut pieces into their strings: pieces of ``SPAN`` bytes, with a hash of the whole string as anchor and another as name."""
    for batch in batches:
        for part, data, bounds in text_blocks(batch, 1 << 20):
            strings, hashes = string_starts(data, bounds), gram_hashes(data)
            anchor, name = (content_names(np.zeros(len(strings), np.uint64), hashes, strings, strings + SPAN, m) for m in (MIX[0], MIX[3]))
            owner = np.searchsorted(bounds, strings, "right") - 1
            start = part["start"].to_numpy()[owner] + strings - bounds[owner]
            yield _batch([anchor, name, part["doc_id"].to_numpy()[owner], start, start + SPAN], ["anchor", "name", "doc_id", "start", "reach"])


def mark_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pieces sorted by anchor, name and place: later copies (``whole``), and first copies that share an anchor.

    Only one row is carried between batches.  What lies beyond the task's first
    and last row is not known, so their anchors count as shared; comparing such
    pieces once more costs time but changes nothing.
    """
    names = ["anchor", "doc_id", "start", "reach", "whole"]
    last, waiting, shared_open = None, None, True  # last: anchor, name and place of the first copy
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, name, doc, start, reach = (c.to_numpy() for c in batch.columns)
        new_anchor, new_name = np.ones(len(anchor), bool), np.ones(len(anchor), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new_name[1:] = new_anchor[1:] | (name[1:] != name[:-1])
        if last:
            new_anchor[0] = anchor[0] != last[0]
            new_name[0] = new_anchor[0] or name[0] != last[1]
        run = np.cumsum(new_anchor)
        kinds = np.bincount(run, new_name)
        shared = kinds > 1
        if not new_anchor[0]:
            shared[0] = shared_open or kinds[0] > 0
            if waiting and shared[0]:
                yield _batch([[v] for v in waiting], names)
        elif not last:
            shared[run[0]] = True
        if new_anchor.any() or shared[0]:
            waiting = None
        first = np.maximum.accumulate(np.where(new_name, np.arange(len(run)), -1))
        first_doc, first_start = np.where(first >= 0, doc[first], last[2] if last else 0), np.where(first >= 0, start[first], last[3] if last else 0)
        repeat = (doc != first_doc) | (start != first_start)
        edge = new_name & shared[run]
        out = np.flatnonzero(repeat | edge)
        yield _batch([anchor[out], doc[out], start[out], reach[out], repeat[out]], names)
        shared_open = bool(shared[run[-1]])
        begun = np.flatnonzero(new_name & (run == run[-1]))
        if not shared_open and len(begun):
            i = begun[0]
            waiting = (anchor[i], doc[i], start[i], reach[i], False)
        last = (anchor[-1], name[-1], first_doc[-1], first_start[-1])
    if waiting:
        yield _batch([[v] for v in waiting], names)


def repeated_spans(texts: list[bytes], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans (doc_id, start, reach) of the pieces whose 100-byte strings stand earlier in another one."""
    sizes = np.array([len(t) for t in texts])
    counts = sizes - SPAN + 1
    piece = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    order, begins = sorted_classes(b"".join(texts), (np.cumsum(sizes) - sizes)[piece] + within, SPAN)
    doc, start = docs[piece], starts[piece] + within
    string = np.empty(len(order), np.int64)
    string[order] = np.cumsum(begins) - 1
    by_place = np.lexsort((start, doc, string))
    first = by_place[np.flatnonzero(np.diff(string[by_place], prepend=-1))][string]
    later = np.flatnonzero((doc != doc[first]) | (start != start[first]))
    if not len(later):
        return (np.zeros(0, np.int64),) * 3
    breaks = np.flatnonzero((np.diff(later, prepend=-2) != 1) | (np.diff(piece[later], prepend=-1) != 0))
    ends = later[np.append(breaks[1:], len(later)) - 1]
    return doc[later[breaks]], start[later[breaks]], start[ends] + SPAN


def compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare pieces sorted by anchor; pieces of one anchor are compared together."""
    held: list[tuple[int, int, int, bytes]] = []
    size = 0

    def compared() -> pa.RecordBatch:
        _, docs, starts, texts = zip(*held, strict=True)
        return _batch(list(repeated_spans(list(texts), np.array(docs), np.array(starts))), ["doc_id", "start", "reach"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size >= CHUNK_BYTES and row[0] != held[-1][0]:
                yield compared()
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield compared()


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
            content, kept, at, removed, n_spans = text.as_py() or b"", [], 0, 0, 0
            for start, reach in sorted((s["start"], s["reach"]) for s in spans or ()):
                if start > at or not n_spans:  # spans that touch are one run
                    kept.append(content[at:start])
                    n_spans, at = n_spans + 1, start
                removed += max(0, reach - at)
                at = max(at, reach)
            kept.append(content[at:])
            rows.append((len(content), removed, n_spans, b"".join(kept)))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _marked(pieces: DataFrame) -> DataFrame:
    order = ["anchor", "name", "doc_id", "start"]
    return stored(pieces.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(mark_repeats, MARKS), "repeat-marks")


def remove_repeats(documents: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Remove repeated text from every document: doc_id, n_bytes, n_removed, n_spans, kept (UTF-8 bytes).

    ``n_spans`` counts the removed runs.  A null text is empty; texts under 100
    bytes stay whole.  Rows that repeat a doc_id with its text count as one
    document, and rows without a doc_id are left as they are.  ``crowd`` bounds how
    many pieces one task compares around an anchor; it never changes the result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8").alias("text"))

    def with_text(edges: DataFrame) -> DataFrame:
        piece = F.substring("text", F.col("start").cast("int") + 1, (F.col("reach") - F.col("start")).cast("int"))
        return texts.join(edges, "doc_id").select("anchor", "doc_id", "start", piece.alias("text")).distinct()

    marks = _marked(texts.where("doc_id is not null").mapInArrow(text_pieces, PIECES))
    edges = marks.where("not whole").distinct()
    crowded = stored(edges.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("anchor"), "crowded-anchors")
    if not crowded.isEmpty():
        strings = _marked(with_text(edges.join(crowded, "anchor", "left_semi")).mapInArrow(single_strings, PIECES))
        edges = edges.join(crowded, "anchor", "left_anti").union(strings.where("not whole").distinct())
        marks = marks.union(strings)
    compared = with_text(edges).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare_pieces, SPANS)
    spans = stored(compared, "repeat-edges").union(marks.where("whole").select("doc_id", "start", "reach"))
    found = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "reach")).alias("spans"))
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.join(found, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(_cleaned, result)
