"""Toxic passages as maximum-scoring segments.

Every word has log-odds of occurring in toxic documents. They come from counts with a
Dirichlet prior: the share of a word's first letters is the prior of a longer beginning,
and so on up to the whole word, so unseen forms of a toxic stem still count. A linear
scan finds all maximal segments of words whose scores add up, and an extreme-value law
fitted to harmless documents says which sums are more than chance in a text that long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.letters import HashTable, LetterWords, letter_words
from basketry.llm.samples import labelled_texts

#: Beginnings of a word that are counted, in letters, before the whole word.
STEMS = (3, 4, 5, 6, 8)
#: Documents that a prior counts for.
PRIOR = 4.0
#: Taken off each word's score, so that neutral words end a segment.
DRIFT = 0.7


@dataclass
class ToxicityModel:
    #: For each kind of beginning and the whole word, its log-odds.
    levels: list[HashTable]
    #: Slope and offset of the extreme-value law, and the weights of the final probability.
    slope: float
    offset: float
    weights: np.ndarray


def _levels(words: LetterWords, which: np.ndarray) -> list[np.ndarray]:
    starts, ends = words.starts[which], words.ends[which]
    return [words.part(starts, np.minimum(starts + size, ends)) for size in STEMS] + [words.part(starts, ends) + np.uint64(1)]


def _log_odds(texts: pa.Array, toxic: np.ndarray) -> list[HashTable]:
    """Log-odds of each beginning and word against the share of toxic documents."""
    seen = []
    for words in letter_words(texts):
        keys = _levels(words, np.arange(len(words.starts)))
        _, first = np.unique(keys[-1] + np.uint64(0x9E3779B97F4A7C15) * words.row.astype(np.uint64), return_index=True)
        seen.append(([k[first] for k in keys], words.row[first]))
    if not seen:
        return [HashTable(np.zeros(0, np.uint64), np.zeros(0)) for _ in range(len(STEMS) + 1)]
    row = np.concatenate([r for _, r in seen])
    base = toxic.mean()
    prior, tables = np.full(len(row), base), []
    for level in range(len(STEMS) + 1):
        key = np.concatenate([k[level] for k, _ in seen])
        keys, first, place = np.unique(key, return_index=True, return_inverse=True)
        # A document counts once for a beginning, however many of its words share it.
        once = np.unique(place * (len(toxic) + 1) + row, return_index=True)[1]
        all_docs, bad_docs = np.bincount(place[once], minlength=len(keys)), np.bincount(place[once], toxic[row[once]], len(keys))
        share = (bad_docs + PRIOR * prior[first]) / (all_docs + PRIOR)
        prior = share[place]
        tables.append(HashTable(keys, np.log(share / (1 - share)) - np.log(base / (1 - base))))
    return tables


def word_scores(words: LetterWords, levels: list[HashTable]) -> np.ndarray:
    """The log-odds of each word, or of the longest known beginning of an unseen one, less the drift."""
    _, first, place = np.unique(words.whole(), return_index=True, return_inverse=True)
    score = np.zeros(len(first))
    for keys, table in zip(_levels(words, first), levels):
        known, at = table.find(keys)
        score[known] = table.values[at]
    return score[place] - DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, sum), in time linear in the number of scores.

    A segment is maximal if no longer or shorter one that overlaps it has a higher sum
    and its sum falls below it at neither end.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    # The last number of a segment is the nearest earlier one with a lower left sum.
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, low, high = at, float(totals[at]), float(totals[at + 1])
        end, back = at + 1, len(found) - 1
        while True:
            while back >= 0 and found[back][2] >= low:
                back = found[back][4]
            if back < 0 or found[back][3] >= high:
                break
            start, _, low, _, before = found[back]
            del found[back:]
            back = before
        found.append((start, end, low, high, back))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def _documents(column: pa.Array, levels: list[HashTable]) -> Iterator[tuple[int, np.ndarray]]:
    """Word scores of each text that has words; a text that came in pieces is put together."""
    held: tuple[int, list[np.ndarray]] | None = None
    for words in letter_words(column):
        scores = word_scores(words, levels)
        bounds = np.r_[0, np.flatnonzero(np.diff(words.row)) + 1, len(words.row)] if len(words.row) else np.zeros(1, np.int64)
        for low, high in zip(bounds[:-1], bounds[1:]):
            row = int(words.row[low])
            if held and held[0] != row:
                yield held[0], np.concatenate(held[1])
                held = None
            held = held or (row, [])
            held[1].append(scores[low:high])
    if held:
        yield held[0], np.concatenate(held[1])


def _evidence(sums: np.ndarray, words: int, slope: float, offset: float) -> np.ndarray:
    """By how much segments exceed what chance gives in a text of that many words, best and in all."""
    above = np.maximum(0, slope * sums - offset - np.log(words))
    surplus = np.maximum(0, sums * slope - 1)
    return np.array([1.0, above.max(initial=0), np.log1p(above.sum()), np.log1p(surplus.sum()), np.log1p(surplus.sum() / np.sqrt(words)), np.log(words) / 5])


def _logistic(table: np.ndarray, label: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    weights = np.zeros(table.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        slope = table.T @ (p - label) + penalty * weights
        weights -= np.linalg.solve((table * (p * (1 - p))[:, None]).T @ table + penalty * np.eye(len(weights)), slope)
    return weights


def learn_toxicity(texts: pa.Table) -> ToxicityModel:
    """Each half of the texts is scored by words counted in the other, to fit the law and the final weights."""
    toxic, column = (texts["label"].to_numpy() == 1).astype(float), texts["text"].combine_chunks()
    if not 0 < toxic.sum() < len(toxic):
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(_log_odds(column[:0], toxic), 1.0, 0.0, np.r_[np.log(share / (1 - share)), np.zeros(5)])
    half = np.arange(len(toxic)) % 2 == 0
    rows = []
    for part in (half, ~half):
        levels = _log_odds(column.filter(pa.array(part)), toxic[part]) if 0 < toxic[part].sum() < part.sum() else _log_odds(column, toxic)
        others = np.flatnonzero(~part)
        for row, scores in _documents(column.filter(pa.array(~part)), levels):
            rows.append((toxic[others[row]], np.array([s for _, _, s in maximal_segments(scores)]), len(scores)))
    # Highest sums in harmless texts follow a Gumbel law whose place moves with the logarithm of the length.
    harmless = np.array([(sums.max(initial=0), np.log(n)) for bad, sums, n in rows if not bad]).reshape(-1, 2)
    slope = np.pi / np.sqrt(6) / max(0.2, harmless[:, 0].std()) if len(harmless) else 1.0
    offset = float((slope * harmless[:, 0] - harmless[:, 1]).mean() - 0.5772) if len(harmless) else 0.0
    table = np.array([_evidence(sums, n, slope, offset) for _, sums, n in rows])
    return ToxicityModel(_log_odds(column, toxic), slope, offset, _logistic(table, np.array([bad for bad, _, _ in rows])))


def _scoring(shared, share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            score, passages = np.full(batch.num_rows, share), np.zeros(batch.num_rows, np.int64)
            for row, scores in _documents(batch.column(2), model.levels):
                sums = np.array([s for _, _, s in maximal_segments(scores)])
                evidence = _evidence(sums, len(scores), model.slope, model.offset)
                score[row] = 1 / (1 + np.exp(-np.clip(evidence @ model.weights, -30, 30)))
                passages[row] = (model.slope * sums > model.offset + np.log(len(scores)) + 3).sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(passages)],
                ["doc_id", "held_out", "score", "predicted", "n_passages"],
            )

    return run


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = 3000, held_out=None
) -> DataFrame:
    """How likely each document is toxic, learned from about `rows` labelled texts of each kind.

    A text without letters, null included, gets 0: it holds no passage. `held_out` marks
    rows in the result and does not affect it.

    Returns one row per input row: doc_id, held_out, score, predicted (1 from 0.5 on) and
    n_passages, the segments that chance gives in fewer than one such text in twenty.
    """
    model = learn_toxicity(labelled_texts(docs, labels, id_col, text_col, label_col, rows))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    marked = F.lit(False) if held_out is None else held_out
    chosen = docs.select(F.col(id_col).alias("doc_id"), marked.alias("held_out"), F.col(text_col).alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(_scoring(shared, 0.0), f"doc_id {id_type}, held_out boolean, score double, predicted int, n_passages long")
