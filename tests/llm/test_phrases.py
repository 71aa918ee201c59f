"""Phrases against a plain count of all word sequences."""

import collections
import random
import re
import tracemalloc
import types

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from basketry.llm import phrases
from basketry.llm.phrases import mine_phrases

SCHEMA = "doc_id long, text string, lang string, rank string, phrase string"


def plain(rows, most_words, least, covered, top):
    f, n = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, most_words + 1):
                f.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    found = {}
    for key, a in f.items():
        lang, words = key[0], key[1:]
        if len(words) > 1 and a >= least:
            cuts = [(l := f[lang, *words[:k]], r := f[lang, *words[k:]]) for k in range(1, len(words))]
            found[key] = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
    hidden = set()
    for lang, *words in found:
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inner = (lang, *words[i : i + k])
                if 100 * f[lang, *words] >= covered * f[inner]:
                    hidden.add(inner)
    out = collections.defaultdict(list)
    for key in found.keys() - hidden:
        score, _, l, r = found[key]
        phrase = " ".join(key[1:])
        out[key[0]].append((-score, -f[key], phrase.encode(), (phrase, f[key], l, r, n[key[0]], score)))
    return sorted((lang, i + 1, *row[3]) for lang, rows in out.items() for i, row in enumerate(sorted(rows)[:top]))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, some of which mostly stand together, with breaks, odd blanks and missing values."""
    pick = random.Random(4)
    parts = ["New York", "new  york city", "in the", "a b c d", "É É", "x-y", "漢字", "one\ttwo", "The", " ", "of", "(of)"]
    texts = ["".join(pick.choice(parts) + pick.choice([" ", " ", " ", ", ", ".\n", "\r", "! "]) for _ in range(pick.randint(0, 60))) for _ in range(150)]
    rows = [(text, pick.choice(["en", "de", None, "und"])) for text in texts]
    return rows + rows[:3] * 4 + [(None, "en"), ("", None), (" , ", "fr"), ("y" * 100_000 + " z", "fr")]


@pytest.mark.parametrize("held", [10**6, 40], ids=["in memory", "spilled"])
def test_phrases_equal_a_plain_count(spark, rows, monkeypatch, held):
    # Small containers, so that they burst and leave as many runs.
    if held < 1000:
        counting = phrases._counting

        def small(length, frequent):
            run = counting(length, frequent)

            def limited(batches):
                phrases.HELD, phrases.BURST = held, 8
                return run(batches)

            return limited

        monkeypatch.setattr(phrases, "_counting", small)
    docs = spark.createDataFrame([(i, text, lang, "x", "y") for i, (text, lang) in enumerate(rows)], SCHEMA)
    for most_words, least, covered, top in ((4, 5, 80, 2000), (2, 3, 80, 7)):
        found = mine_phrases(docs, most_words=most_words, least=least, covered=covered, top=top).collect()
        assert sorted(map(tuple, found)) == plain(rows, most_words, least, covered, top)


def test_a_burst_trie_keeps_all_counts():
    pick = np.random.default_rng(3)
    trie, counts = phrases.Node(), collections.Counter()
    for _ in range(60):
        words = phrases.mix(pick.integers(0, 200, (5_000, 2), dtype=np.uint64))
        codes = phrases.runs_of(words.ravel(), 2)[::2]
        unique, first, f = np.unique(codes, return_index=True, return_counts=True)
        trie.add(phrases.Counts(unique, words[first], f, np.full(len(first), None, object)))
        counts.update(map(tuple, words.tolist()))
    runs = list(trie.run())
    assert {tuple(w): int(n) for run in runs for w, n in zip(run.words.tolist(), run.f)} == counts
    assert sum(len(run.codes) for run in runs) <= trie.size


def test_no_texts_give_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_task_holds_the_frequent_phrases_as_bits():
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 3), pa.array(["a b c. a b", "a b", None])], ["lang", "text"])
    assert sum(r.num_rows for r in phrases._counting(1, None)(iter([batch]))) == 4
    bits = types.SimpleNamespace(value=np.full(1 << (phrases.CELL_BITS - 3), 255, np.uint8))
    tracemalloc.start()
    try:
        found = [(len(r["rest"][i].as_py()), r["f"][i].as_py()) for r in phrases._counting(2, bits)(iter([batch])) for i in range(r.num_rows)]
        assert sorted(found) == [(8, 1), (8, 3)] and tracemalloc.get_traced_memory()[1] < 1 << (phrases.CELL_BITS - 1)
    finally:
        tracemalloc.stop()


def test_a_task_holds_few_phrases_however_many_it_counts():
    pick = np.random.default_rng(5)
    # Made-up texts of random letters, so that nearly every pair of words is new.
    texts = [" ".join(map(chr, 0x4E00 + row)) for row in pick.integers(0, 20_000, (3_000, 500))]
    batch = pa.RecordBatch.from_arrays([pa.array(["zh"] * len(texts)), pa.array(texts)], ["lang", "text"])
    bits = types.SimpleNamespace(value=np.full(1 << (phrases.CELL_BITS - 3), 255, np.uint8))
    tracemalloc.start()
    try:
        assert sum(int(pc.sum(run["f"]).as_py()) for run in phrases._counting(2, bits)(iter([batch]))) == 3_000 * 499
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()
