"""The language of a text, word by word.

A known word counts by how frequent it is in each language. An unseen word is judged by
the longest of its parts that are known: n-grams of four characters, or of three, two
or one.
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

UNKNOWN = "und"
LONGEST_PART = 4
#: A word met less often in training is treated as unseen.
LEAST_COUNT = 3


@dataclass
class LanguageModel:
    names: list[str]
    words: HashTable
    parts: dict[int, HashTable]


def _parts(words: LetterWords, which: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all parts of `size` characters of the chosen words, and whose they are."""
    count = np.maximum(words.ends[which] - words.starts[which] - size + 1, 0)
    owner = np.repeat(np.arange(len(which)), count)
    start = words.starts[which][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return words.part(start, start + size), owner


Counts = tuple[np.ndarray, np.ndarray]


def _counts(keys: np.ndarray, languages: np.ndarray, count: int) -> Counts:
    """The distinct keys, and how often each occurs in each language."""
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place * count + languages, minlength=len(found) * count).reshape(-1, count)


def _frequencies(counted: list[Counts], count: int, least: int) -> HashTable:
    """Smoothed logarithmic frequency of each key in each language, from the counts of all slices."""
    if not counted:
        return HashTable(np.zeros(0, np.uint64), np.zeros((0, count)))
    found, place = np.unique(np.concatenate([keys for keys, _ in counted]), return_inverse=True)
    table = np.zeros((len(found), count))
    np.add.at(table, place, np.concatenate([times for _, times in counted]))
    share = np.log((table + 0.5) / (table.sum(0) + 0.5 * len(found)))
    kept = table.sum(1) >= least
    return HashTable(found[kept], share[kept])


def learn_languages(texts: pa.Table) -> LanguageModel:
    names = sorted(set(texts["label"].to_pylist()))
    number = {name: place for place, name in enumerate(names)}
    label, count = np.array([number[x] for x in texts["label"].to_pylist()], np.int64), max(1, len(names))
    whole: list[Counts] = []
    parts: dict[int, list[Counts]] = {size: [] for size in range(1, LONGEST_PART + 1)}
    for words in letter_words(texts["text"]):
        whole.append(_counts(words.whole(), label[words.row], count))
        for size, counted in parts.items():
            keys, owner = _parts(words, np.arange(len(words.starts)), size)
            counted.append(_counts(keys, label[words.row][owner], count))
    return LanguageModel(names, _frequencies(whole, count, LEAST_COUNT), {size: _frequencies(counted, count, 1) for size, counted in parts.items()})


def word_scores(words: LetterWords, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Scores of each distinct word in each language, and which of them each word is."""
    hashes, first, place = np.unique(words.whole(), return_index=True, return_inverse=True)
    scores = np.zeros((len(hashes), len(model.names)))
    known, at = model.words.find(hashes)
    scores[known] = model.words.values[at]
    unseen = np.flatnonzero(~known)
    for size in range(LONGEST_PART, 0, -1):
        keys, owner = _parts(words, first[unseen], size)
        known, at = model.parts[size].find(keys)
        owner = owner[known]
        hits = np.bincount(owner, minlength=len(unseen))
        for language in range(len(model.names)):
            total = np.bincount(owner, model.parts[size].values[at, language], len(unseen))
            scores[unseen[hits > 0], language] = total[hits > 0] / hits[hits > 0]
        unseen = unseen[hits == 0]
    return scores, place


def _predicting(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            totals, letters = np.zeros((batch.num_rows, len(model.names))), np.zeros(batch.num_rows, np.int64)
            for words in letter_words(batch.column(2)):
                scores, place = word_scores(words, model)
                letters += np.bincount(words.row, minlength=batch.num_rows)
                for language in range(len(model.names)):
                    totals[:, language] += np.bincount(words.row, scores[place, language], batch.num_rows)
            if model.names:
                best = totals.argmax(1)
                score = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
            found = (letters > 0) & bool(model.names)
            names = [model.names[best[i]] if found[i] else UNKNOWN for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(np.where(found, score if model.names else 0.0, 0.0))],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    return run


def predict_languages(
    docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = 1500, held_out=None
) -> DataFrame:
    """The language of each document, learned from about `rows` texts of `training` for each language.

    Texts that are null or have no letter are `und` with a score of 0, as are all texts
    if nothing could be learned. The score is the model's probability. `held_out` marks
    rows in the result and does not affect it.

    Returns one row per input row: doc_id, held_out, lang_pred, score.
    """
    model = learn_languages(labelled_texts(training, training, id_col, text_col, lang_col, rows))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    marked = F.lit(False) if held_out is None else held_out
    chosen = docs.select(F.col(id_col).alias("doc_id"), marked.alias("held_out"), F.col(text_col).alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(_predicting(shared), f"doc_id {id_type}, held_out boolean, lang_pred string, score double")
