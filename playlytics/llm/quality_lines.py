"""Quality rules that label every line as content or boilerplate.

Simple counts reject short and repetitive texts.  For the rest a linear-chain
conditional random field labels the lines: each line has scores from its make-up
(symbols, capitals, separators, digits, word lengths) and neighbouring lines
influence each other through transition scores.  Viterbi decoding finds the best
labelling of the whole text, and a document stays when most of its characters
lie in content lines.

The field is fitted on a bounded sample of labelled documents
(``TrainingSample``).  A line takes the label of its document, and the sampled
documents are laid end to end, so that the field also learns how labels change.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics.llm.text_blocks import IS_SPACE, counts_between, text_blocks, word_starts

FEATURES = 8
WINDOW = 32

METRICS = T.StructType(
    [
        *[T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("content_share", T.DoubleType()),
        T.StructField("kept", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class TrainingSample:
    """How many labelled documents, and lines of each, the field is fitted on."""

    documents: int = 1500
    lines: int = 32


@dataclass(frozen=True)
class LineField:
    """Scores of content against boilerplate per feature, and of one label following another."""

    weights: np.ndarray
    transitions: np.ndarray

    def content_lines(self, scores: np.ndarray) -> np.ndarray:
        """Viterbi decoding: whether each line is content, given the content scores of one or more lines."""
        (stay_out, enter), (leave, stay_in) = self.transitions.tolist()
        out, inside = 0.0, float(scores[0])
        came = [(False, False)]  # nothing comes before the first line
        for score in scores[1:].tolist():
            to_out, to_in = leave + inside > stay_out + out, stay_in + inside >= enter + out
            came.append((to_out, to_in))
            out, inside = (leave + inside if to_out else stay_out + out), (stay_in + inside if to_in else enter + out) + score
        labels = np.empty(len(came), bool)
        label = inside >= out
        for i in range(len(came) - 1, -1, -1):
            labels[i] = label
            label = came[i][label]
        return labels


def _marks(data: np.ndarray, characters: bytes) -> np.ndarray:
    wanted = np.zeros(256, bool)
    wanted[list(characters)] = True
    return np.flatnonzero(wanted[data])


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its word characters, and the first line number of every text."""
    breaks = np.flatnonzero(data == 10)
    cuts = np.sort(np.concatenate([bounds, breaks + 1]), kind="stable")  # an empty last line is a line too
    first_line = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
    letters = np.flatnonzero(~IS_SPACE[data] & ((data & 0xC0) != 0x80))
    chars = counts_between(letters, cuts)
    words = counts_between(word_starts(data, bounds), cuts)
    share = lambda wanted: counts_between(_marks(data, wanted), cuts) / np.maximum(chars, 1)
    features = np.stack(
        [
            np.ones(len(chars)),
            share(b"#*$%&<>") * 4,
            share(b"|") * 8,
            share(b"!?") * 4,
            share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") * 2,
            share(b"0123456789") * 4,
            np.log1p(words) / 4,
            chars / np.maximum(words, 1) / 10,
        ],
        axis=1,
    )
    return features, chars, first_line


def _repeat_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice."""
    if len(words) < 4:
        return 0
    windows = np.fromiter(map(hash, zip(words, words[1:], words[2:], strict=False)), np.int64, len(words) - 2)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(len(words), bool)
    for shift in range(3):
        repeated[order[1:][same] + shift] = True
        repeated[order[:-1][same] + shift] = True
    return int(repeated.sum())


def _judged(batches: Iterator[pa.RecordBatch], field: LineField, least_words: int, least_share: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, bounds in text_blocks(batch):
            features, chars, first_line = line_features(data, bounds)
            scores = features @ field.weights
            symbols = counts_between(_marks(data, b"#*$%&|<>"), bounds)
            rows = []
            whole = data.tobytes()
            for i in range(part.num_rows):
                text = whole[bounds[i] : bounds[i + 1]]
                words = text.split()
                lines = [x for x in text.split(b"\n") if x and not x.isspace()]
                own = slice(first_line[i], first_line[i + 1])
                n_chars, repeats = int(chars[own].sum()), _repeat_words(words)
                failed = len(words) < least_words or 2 * repeats > len(words)
                content = int(chars[own][field.content_lines(scores[own])].sum()) / n_chars if n_chars else 0.0
                rows.append((len(words), n_chars, int(symbols[i]), len(lines) - len(set(lines)), repeats, failed, content, not failed and content >= least_share))
            yield pa.RecordBatch.from_arrays(
                [part["document"], *(pa.array(c) for c in zip(*rows, strict=True))], names=["document", *METRICS.names]
            )


def judge_documents(documents: DataFrame, field: LineField, least_words: int = 50, least_share: float = 0.5) -> DataFrame:
    """Judge every whole text: a struct ``document`` with the row's own columns, and ``METRICS``.

    ``base_failed``: under ``least_words`` words, or over half of the words lie
    in repeated windows of three.  ``kept``: not failed, and at least
    ``least_share`` of the characters in content lines.  A null or empty text
    has no words and fails.  Rows are judged alone, so repeated rows and extra
    columns of any name pass through unchanged.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    named = documents.select(row, F.encode("text", "UTF-8").alias("text"))
    schema = T.StructType([named.schema["document"], *METRICS])
    return named.mapInArrow(lambda batches: _judged(batches, field, least_words, least_share), schema)


def train_line_field(documents: DataFrame, labels: DataFrame, sample: TrainingSample = TrainingSample()) -> LineField:
    """Fit the field on documents labelled by ``labels`` (``doc_id``, ``quality`` 1 or 0).

    Without labelled rows all scores are zero, and every line counts as content.
    """
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id")).limit(sample.documents)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in text_blocks(batch):
                features, _, first = line_features(data, bounds)
                kept = [features[a : min(b, a + sample.lines)].ravel().tolist() for a, b in zip(first, first[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["quality"], pa.array(kept, pa.list_(pa.float64()))], names=["doc_id", "quality", "lines"])

    labelled = documents.select("doc_id", F.encode("text", "UTF-8").alias("text")).join(F.broadcast(chosen), "doc_id")
    schema = T.StructType([labelled.schema["doc_id"], labelled.schema["quality"], T.StructField("lines", T.ArrayType(T.DoubleType()))])
    rows = labelled.mapInArrow(lines, schema).orderBy(F.xxhash64("doc_id")).collect()  # at most sample.documents labels
    if not rows:
        return LineField(np.zeros(FEATURES), np.zeros((2, 2)))
    features = np.concatenate([np.reshape(r["lines"], (-1, FEATURES)) for r in rows])
    truth = np.concatenate([np.full(len(r["lines"]) // FEATURES, int(r["quality"]) > 0) for r in rows])
    return fit_line_field(features, truth)


def fit_line_field(features: np.ndarray, truth: np.ndarray, steps: int = 120, rate: float = 0.2, shrink: float = 1e-3) -> LineField:
    """Maximum likelihood by gradient ascent, over windows of ``WINDOW`` lines."""
    windows = -(-len(truth) // WINDOW)  # the last one is filled up with lines from the start
    x = np.resize(features, (windows, WINDOW, FEATURES))
    y = np.resize(truth, (windows, WINDOW)).astype(int)
    values, speed, size = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1], y[:, 1:]), 1)
    for step in range(1, steps + 1):
        weights, moves = values[:FEATURES], np.exp(values[FEATURES:].reshape(2, 2))
        local = np.stack([np.ones(x.shape[:2]), np.exp(np.clip(x @ weights, -30, 30))], axis=2)
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for i in range(1, WINDOW):
            ahead[:, i] = (ahead[:, i - 1] @ moves) * local[:, i]
            ahead[:, i] /= ahead[:, i].sum(1, keepdims=True)
        for i in range(WINDOW - 2, -1, -1):
            behind[:, i] = (behind[:, i + 1] * local[:, i + 1]) @ moves.T
            behind[:, i] /= behind[:, i].sum(1, keepdims=True)
        here = ahead * behind
        here /= here.sum(2, keepdims=True)
        pairs = ahead[:, :-1, :, None] * moves * (behind * local)[:, 1:, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        gradient = np.concatenate([((y - here[:, :, 1])[:, :, None] * x).sum((0, 1)), (seen - pairs.sum((0, 1))).ravel()]) / y.size
        gradient -= shrink * values
        speed, size = 0.9 * speed + 0.1 * gradient, 0.99 * size + 0.01 * gradient**2
        values = values + rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return LineField(values[:FEATURES], values[FEATURES:].reshape(2, 2))
