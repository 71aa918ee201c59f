"""A learned decision list that keeps or rejects documents by their statistics.

Rules are conjunctions of thresholds such as `symbol_share >= 0.08 and mean_word >= 6`.
They are learned one after the other: a rule grows condition by condition on one part of
the labelled documents, is pruned on another part, and the documents it covers are set
aside before the next. The list becomes one conditional expression, so that judging a
corpus is a plain projection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
_SPACE_CHARS = " \t\n\x0b\x0c\r"
#: What the rules may look at.
FEATURES = ["n_words", "mean_word", "symbol_share", "capital_share", "mark_share", "repeat_share", "dup_line_share", "words_per_line"]
TRAINING_ROWS = 20_000


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add to (doc_id, text): n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the features.

    A word is a run of characters other than white space; a null text has none. Repeated
    words are those in any three-word window that the text holds twice or more.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    first = docs.withColumns({
        "__words": F.filter(F.split(text, _SPACE), lambda w: w != ""),
        "__lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE_CHARS)) != ""),
        "word_chars": F.length(F.translate(text, _SPACE_CHARS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_marks": F.length(text) - F.length(F.translate(text, "!?\"=|", "")),
    })
    counted = first.select(
        *[c for c in first.columns if c not in ("__words", "__lines")],
        F.size("__words").cast("long").alias("n_words"), F.size("__lines").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.transform("__words", lambda w: F.xxhash64(w)).alias("__hashes"),
    )
    window = lambda i: F.xxhash64(F.get("__hashes", i), F.get("__hashes", i + 1), F.get("__hashes", i + 2))
    places = F.when(F.size("__hashes") >= 3, F.sequence(F.lit(0), F.size("__hashes") - 3)).otherwise(F.array().cast("array<int>"))
    # Sorted by the whole hash, equal windows always stand together.
    ordered = counted.withColumn("__sorted", F.sort_array(F.transform(places, lambda i: F.struct(window(i).alias("hash"), i.alias("place"))))).drop("__hashes")
    same = lambda i, j: F.coalesce(F.get("__sorted", i)["hash"] == F.get("__sorted", j)["hash"], F.lit(False))
    repeated = ordered.withColumn("__repeated", F.filter("__sorted", lambda _, i: same(i, i + 1) | ((i > 0) & same(i, F.greatest(i - 1, F.lit(0))))))
    covered = F.flatten(F.transform("__repeated", lambda p: F.transform(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda k: p["place"] + k)))
    done = repeated.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")).drop("__sorted", "__repeated")
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    features = {
        "mean_word": F.col("word_chars") / words, "symbol_share": F.col("n_symbols") / chars, "capital_share": F.col("n_capitals") / chars,
        "mark_share": F.col("n_marks") / chars, "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / lines, "words_per_line": F.col("n_words") / lines,
    }
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # Generated rows keep later filters above this point; pushed below, they would repeat the counting for every condition.
    found = F.inline(F.array(F.struct(*counts, *[value.alias(name) for name, value in features.items()])))
    return done.select(*docs.columns, found)


def base_failed() -> Column:
    """Too short, or more than half of the words repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    bound: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] >= self.bound if self.at_least else table[self.feature] < self.bound

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.bound:.4g}"

    def column(self) -> Column:
        return F.col(self.feature) >= self.bound if self.at_least else F.col(self.feature) < self.bound


def _covers(rule: list[Condition], table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule]) if rule else np.ones(len(next(iter(table.values()))), bool)


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int) -> list[Condition]:
    """Add the condition that gains most information about bad documents until none gains or all covered are bad."""
    rule: list[Condition] = []
    covered = np.ones(len(bad), bool)
    while len(rule) < most and bad[covered].any() and not bad[covered].all():
        before, best = np.log2(bad[covered].mean()), (1e-9, None)
        for feature, values in table.items():
            for bound in np.unique(np.quantile(values[covered], np.linspace(0, 1, 65)[1:-1])):
                for at_least in (True, False):
                    held = covered & Condition(feature, at_least, float(bound)).holds({feature: values})
                    hits = bad[held].sum()
                    gain = hits * (np.log2(hits / held.sum()) - before) if hits else 0
                    if gain > best[0]:
                        best = (gain, Condition(feature, at_least, float(bound)))
        if best[1] is None:
            break
        rule.append(best[1])
        covered &= best[1].holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_rules: int = 12, most_conditions: int = 4) -> list[list[Condition]]:
    """Rules that each cover mostly bad documents, in order; every third row prunes what the others grow."""
    prunes = np.arange(len(bad)) % 3 == 0
    rules: list[list[Condition]] = []
    left = np.ones(len(bad), bool)
    while len(rules) < most_rules and (bad & left & ~prunes).any():
        grown = _grow({k: v[left & ~prunes] for k, v in table.items()}, bad[left & ~prunes], most_conditions)
        held_out, bad_out = {k: v[left & prunes] for k, v in table.items()}, bad[left & prunes]
        worth = []
        for size in range(1, len(grown) + 1):
            covered = _covers(grown[:size], held_out)
            hits, misses = bad_out[covered].sum(), (~bad_out[covered]).sum()
            worth.append(((hits - misses) / max(1, hits + misses), hits, -size))
        if not worth:
            break
        value, hits, size = max(worth)
        if hits < 2 or (value + 1) / 2 < precision:
            break
        rules.append(grown[:-size])
        left &= ~_covers(rules[-1], table)
    return rules


def labelled_statistics(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Features of at most `rows` labelled documents that pass the fixed limits, and which of them are bad.

    The rows are chosen by a hash of their ids.
    """
    chosen = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("__id"), F.col(label_col).alias("__label"))
    chosen = chosen.orderBy(F.xxhash64("__id"), "__id").limit(rows)
    texts = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id")).select(F.col(text_col).alias("text"), "__id", "__label")
    found = sorted(with_statistics(texts).where(~base_failed()).select("__id", "__label", *FEATURES).collect())
    values = np.array([row[2:] for row in found], float).reshape(-1, len(FEATURES))
    return dict(zip(FEATURES, values.T)), np.array([row[1] == 0 for row in found], bool)


def verdict(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that rejects a document, from 1; 0 if none does."""
    found = F.when(F.lit(False), 0)
    for number, rule in enumerate(rules, 1):
        held = F.lit(True)
        for condition in rule:
            held = held & condition.column()
        found = found.when(held, number)
    return found.otherwise(0)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = TRAINING_ROWS) -> DataFrame:
    """Whether each document passes the fixed limits and the learned rules.

    Labels are 1 for good and 0 for bad; null ones are left out, and without labels only
    the fixed limits apply. A null or empty text fails for its length. Rows that repeat
    an id are judged one by one.

    Returns one row per input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and rule (which learned rule rejects it, 0: none).
    """
    rules = learn_rules(*labelled_statistics(docs, labels, id_col, text_col, label_col, rows))
    judged = with_statistics(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    judged = judged.withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules))
    kept = ~F.col("base_failed") & (F.col("rule") == 0)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "rule")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = TRAINING_ROWS) -> DataFrame:
    """The documents that pass the limits and the rules, with all their columns as they were."""
    rules = learn_rules(*labelled_statistics(docs, labels, id_col, text_col, label_col, rows))
    packed = docs.select(F.struct(*docs.columns).alias("__row"), F.col(text_col).alias("text"))
    return with_statistics(packed).where(~base_failed() & (verdict(rules) == 0)).select("__row.*")
