"""Document quality from the quality of its lines.

A linear-chain conditional random field labels every line good or bad by what the line
and its neighbours look like. The chance that a line is good, from the forward and
backward messages of the whole text, counts by the line's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.samples import labelled_texts
from basketry.llm.tokens import SPACED, TextSlice, runs_of, text_slices, words_of

#: Kinds of characters whose share of a line is a feature.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&<>", b"|", b"!?", b"0123456789", b".,;:", b" \t"]
OWN = len(KINDS) + 5
#: Documents with more lines are learned from in parts of so many.
TRAINING_CHAIN = 300
_KIND = np.zeros((len(KINDS), 256), np.float32)
for _row, _kind in enumerate(KINDS):
    _KIND[_row, list(_kind)] = 1


@dataclass
class Lines:
    """Lines of a slice in order: features, length in bytes, and the range of lines of each row."""

    features: np.ndarray
    length: np.ndarray
    rows: np.ndarray


def lines_of(text: TextSlice) -> Lines:
    """The lines that have a word, with features of their own and of both neighbours."""
    words = words_of(text, SPACED)
    breaks = np.flatnonzero(text.data == 10)
    starts = np.unique(np.r_[text.offsets[:-1], breaks + 1])
    starts = starts[starts < len(text.data)]
    first = np.searchsorted(words.starts, np.r_[starts, len(text.data)])
    full = np.diff(first) > 0
    if not full.any():
        return Lines(np.zeros((0, 3 * OWN + 1)), np.zeros(0), np.zeros(len(text.offsets), np.int64))
    length = np.diff(np.r_[starts, len(text.data)])[full].astype(float)
    shares = [np.add.reduceat(kind[text.data], starts)[full] / length for kind in _KIND]
    low, count = first[:-1][full], np.diff(first)[full]
    row = np.searchsorted(text.offsets, starts[full], "right") - 1

    # Words in three-word windows that the row holds more than once, and words equal to the one before.
    of_word = np.searchsorted(words.rows, np.arange(len(words.hashes)), "right").astype(np.uint64)
    _, place, times = np.unique(runs_of(words.hashes, 3) + of_word * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    again = (times[place] > 1).astype(float)
    same = np.r_[0.0, words.hashes[1:] == words.hashes[:-1]]
    total = lambda values: np.add.reduceat(values, low)
    whole = total(words.hashes * (2 * np.arange(len(words.hashes)).astype(np.uint64) - 2 * np.repeat(low, count).astype(np.uint64) + np.uint64(1)))
    _, place, times = np.unique(whole + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    own = np.stack([*shares, total(again) / count, total(same) / count, times[place] > 1, np.log1p(count) / 5, np.minimum(length / count, 40) / 10], 1)

    rows = np.searchsorted(row, np.arange(len(text.offsets)))
    before, after = np.r_[own[:1] * 0, own[:-1]], np.r_[own[1:], own[:1] * 0]
    heads, tails = rows[:-1][rows[:-1] < rows[1:]], rows[1:][rows[:-1] < rows[1:]] - 1
    before[heads], after[tails] = own[heads], own[tails]
    return Lines(np.hstack([own, before, after, np.ones((len(own), 1))]), length, rows)


@dataclass
class LineModel:
    """Weights of a good line's features, scores of neighbouring labels, and the final line through the logits."""

    weights: np.ndarray
    pairs: np.ndarray
    final: np.ndarray


def marginals(scores: np.ndarray, rows: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each line is good, and the expected number of each pair of neighbouring labels.

    All rows advance together, longest first, so the number of steps is that of the longest text.
    """
    length = np.diff(rows)
    order = np.argsort(-length, kind="stable")
    start, length = rows[:-1][order], length[order]
    steps = int(length.max(initial=0))
    active = np.searchsorted(-length, -np.arange(steps), "left")
    potential = np.exp(np.clip(np.stack([-scores, scores], 1) / 2, -20, 20))
    link = np.exp(pairs)
    forward, backward = np.ones_like(potential), np.ones_like(potential)
    for t in range(steps):
        at = start[: active[t]] + t
        message = potential[at] if t == 0 else potential[at] * (forward[at - 1] @ link)
        forward[at] = message / message.sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        at = start[: active[t + 1]] + t
        message = (potential[at + 1] * backward[at + 1]) @ link.T
        backward[at] = message / message.sum(1, keepdims=True)
    both = forward * backward
    inner = np.ones(len(scores), bool)
    inner[rows[1:][np.diff(rows) > 0] - 1] = False
    left = np.flatnonzero(inner)
    joint = forward[left][:, :, None] * link * (potential[left + 1] * backward[left + 1])[:, None, :]
    return both[:, 1] / both.sum(1), (joint / joint.sum((1, 2), keepdims=True)).sum(0)


def _document_logits(lines: Lines, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of the length-weighted share of good lines, for each row that has lines."""
    has = np.flatnonzero(np.diff(lines.rows) > 0)
    if not len(has):
        return has, np.zeros(0)
    share = np.add.reduceat(good * lines.length, lines.rows[has]) / np.add.reduceat(lines.length, lines.rows[has])
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return has, np.log(share / (1 - share))


def learn_lines(texts: pa.Table, steps: int = 150, rate: float = 0.1, penalty: float = 1e-3) -> LineModel:
    """Maximise the likelihood of the labels, each line having its document's, by gradient steps."""
    label, features, length, sizes, owner = texts["label"].to_numpy() == 1, [], [], [], []
    for text in text_slices(texts["text"]):
        found = lines_of(text)
        for row, (low, high) in enumerate(zip(found.rows[:-1], found.rows[1:])):
            for first in range(low, high, TRAINING_CHAIN):
                last = min(first + TRAINING_CHAIN, high)
                features.append(found.features[first:last])
                length.append(found.length[first:last])
                sizes.append(last - first)
                owner.append(text.first + row)
    good = label[owner].astype(float) if owner else np.zeros(0)
    base = np.log((good.sum() + 0.5) / (len(good) - good.sum() + 0.5))
    weights, pairs = np.zeros(3 * OWN + 1), np.zeros((2, 2))
    if not 0 < good.sum() < len(good):
        return LineModel(weights, pairs, np.array([base, 0.0]))
    lines = Lines(np.concatenate(features), np.concatenate(length), np.r_[0, np.cumsum(sizes)])
    wanted = np.repeat(good, sizes)
    counted = np.diag([((np.array(sizes) - 1) * (1 - good)).sum(), ((np.array(sizes) - 1) * good).sum()])
    moment = [np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)]
    for step in range(1, steps + 1):
        chance, expected = marginals(lines.features @ weights, lines.rows, pairs)
        slope = np.r_[lines.features.T @ (wanted - chance) / len(wanted) - penalty * weights, ((counted - expected) / len(wanted) - penalty * pairs).ravel()]
        moment[0] = 0.9 * moment[0] + 0.1 * slope
        moment[1] = 0.99 * moment[1] + 0.01 * slope**2
        move = rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
        weights, pairs = weights + move[:-4], pairs + move[-4:].reshape(2, 2)
    _, logits = _document_logits(lines, marginals(lines.features @ weights, lines.rows, pairs)[0])
    final, table = np.array([0.0, 1.0]), np.stack([np.ones(len(logits)), logits], 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(table @ final, -30, 30)))
        final -= np.linalg.solve((table * (p * (1 - p))[:, None]).T @ table + 0.1 * np.eye(2), table.T @ (p - good) + 0.1 * (final - [0, 1]))
    return LineModel(weights, pairs, final)


def _scoring(shared, empty: float, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            score = np.full(batch.num_rows, empty)
            for text in text_slices(batch.column(2)):
                lines = lines_of(text)
                good, _ = marginals(lines.features @ model.weights, lines.rows, model.pairs)
                has, logits = _document_logits(lines, good)
                score[text.first + has] = 1 / (1 + np.exp(-np.clip(model.final[0] + model.final[1] * logits, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    return run


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    rows: int = 3000, threshold: float = 0.3, held_out=None,
) -> DataFrame:
    """How likely each document is good, learned from about `rows` labelled texts of each kind.

    A text without words, null included, gets 0: it has no good line. `held_out` marks
    rows in the result and does not affect it.

    Returns one row per input row: doc_id, held_out, score, predicted (1 from `threshold` on).
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_lines(labelled_texts(docs, labels, id_col, text_col, label_col, rows)))
    marked = F.lit(False) if held_out is None else held_out
    chosen = docs.select(F.col(id_col).alias("doc_id"), marked.alias("held_out"), F.col(text_col).alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(_scoring(shared, 0.0, threshold), f"doc_id {id_type}, held_out boolean, score double, predicted int")
