"""Removed passages against a plain search for every string."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketry.llm import repeats
from basketry.llm.repeats import COVER, PERIOD, remove_repeats

SCHEMA = "doc_id long, text string, slice string, ids int"


def plain(rows, length):
    least = {}
    data = [(LAST if i is None else i, (t or "").encode()) for i, t in rows]
    for doc, text in data:
        for at in range(len(text) - length + 1):
            key = text[at : at + length]
            least[key] = min(least.get(key, doc), doc)
    out = []
    for (doc_id, _), (doc, text) in zip(rows, data):
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if least[text[at : at + length]] < doc:
                gone[at : at + length] = [True] * length
        edges = [i for i in range(len(text) + 1) if (i > 0 and gone[i - 1]) != (i < len(text) and gone[i])]
        out.append((doc_id, len(text), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


LAST = 2**63 - 1


def found(df):
    return sorted([(r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in df.collect()], key=str)


def test_any_two_places_have_samples_at_the_same_distance():
    for gap in range(PERIOD):
        assert any((a + gap) % PERIOD in COVER for a in COVER)


@pytest.mark.parametrize("slice_bytes, bucket_bytes, broadcast", [(4 << 20, 8 << 20, 64 << 20), (3000, 1000, 0)], ids=["one slice", "many slices"])
@pytest.mark.parametrize("length", [32, 50])
def test_removed_passages_equal_a_plain_search(spark, monkeypatch, slice_bytes, bucket_bytes, broadcast, length):
    pick = random.Random(length)
    passages = ["".join(pick.choices("abcdé ", k=pick.randint(20, 160))) for _ in range(12)]
    rows = []
    for i in range(120):
        parts = [pick.choice(passages)[pick.randint(0, 15) :] if pick.random() < 0.5 else "".join(pick.choices("abcdefg", k=pick.randint(0, 90))) for _ in range(pick.randint(0, 6))]
        rows.append((i * 7 % 121, "".join(parts)))
    rows += [rows[5]] * 3 + [(5, passages[0] * 3), (5, passages[0]), (None, passages[1]), (None, passages[1] * 2), (200, None), (201, ""), (202, "x" * 5000), (-3, passages[2])]
    packed = repeats._packed

    def small(batches):
        repeats.SLICE_BYTES = slice_bytes
        return packed(batches)

    monkeypatch.setattr(repeats, "_packed", small)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(repeats, "BROADCAST_BYTES", broadcast)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    assert found(remove_repeats(docs, length=length)) == plain(rows, length)


def test_an_empty_table_has_no_repeats(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        remove_repeats(spark.createDataFrame([], SCHEMA), length=20)


def test_few_slices_are_stored_together(spark, scratch):
    # Made-up texts that fill a slice each.
    texts = spark.range(0, 9, 1, 1).select("id", F.repeat(F.col("id").cast("string"), repeats.SLICE_BYTES).alias("text"))
    stored = repeats.store_slices(texts, f"{scratch}/slices")
    assert stored.count() == 9
    parts = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in stored.inputFiles()]
    assert max(part.row_group(n).num_rows for part in parts for n in range(part.num_row_groups)) <= repeats.SLICES_AT_ONCE
