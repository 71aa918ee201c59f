"""Operators over documents, against plain versions, on small made-up and odd rows."""

import collections
import hashlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import groups, near_duplicates as near_module
from basketry.llm.decontamination import find_contamination, remove_contaminated
from basketry.llm.languages import predict_languages
from basketry.llm.line_quality import score_quality
from basketry.llm.mixing import mix_sources, mixed_documents
from basketry.llm.near_duplicates import keep_one_of_each, near_duplicates
from basketry.operators import connected
from basketry.operators.connected import components
from basketry.llm.personal_data import find_personal_data, listed, merged, pattern_spans
from basketry.llm.quality_rules import judge_quality, keep_good
from basketry.llm.samples import labelled_texts
from basketry.llm.sharding import assign_shards
from basketry.llm.toxicity import maximal_segments, score_toxicity

SCHEMA = "doc_id long, text string, source string, lang string, label string, kept string, node long"


def prose(words, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Near and exact copies, null, empty, blank, short, very long and repeated rows, with columns whose names clash."""
    base = prose(200, 1)
    edited = base.replace(base.split()[100], "changed")
    texts = [base, edited, base, prose(200, 2), None, "", " \n\t ", "two words", "TWO  words", prose(40_000, 3), "é ñ ß 漢字 " * 30, "\U0001f600 a@b.co +1 (234) 555-0199"]
    rows = [(i, text, None if i % 4 == 3 else f"s{i % 4}", "en", "x", "y", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + [(20, "same row", "s0", "en", "x", "y", 7)] * 3, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1, 0), (3, 1, None), (9, None, 1), (11, 0, 1)], "doc_id long, quality int, toxic int")


def operators(labels, benchmark):
    return {
        "near": lambda d: near_duplicates(d), "mix": lambda d: mix_sources(d), "personal": lambda d: find_personal_data(d),
        "overlap": lambda d: find_contamination(d, benchmark), "rules": lambda d: judge_quality(d, labels), "shards": lambda d: assign_shards(d, prefix="new_"),
        "quality": lambda d: score_quality(d, labels), "toxic": lambda d: score_toxicity(d, labels), "language": lambda d: predict_languages(d, d),
    }


@pytest.mark.parametrize("name", ["near", "mix", "personal", "overlap", "rules", "shards", "quality", "toxic", "language"])
def test_every_row_gets_a_result_and_an_empty_table_none(spark, docs, labels, name):
    run = operators(labels, spark.createDataFrame([(1, "two words"), (2, None), (None, "x")], "item_id int, text string"))[name]
    assert collections.Counter(r.doc_id for r in run(docs).collect()) == collections.Counter(r.doc_id for r in docs.collect())
    assert run(docs.limit(0)).collect() == []


def test_near_duplicates_match_comparing_all_sets(spark):
    pick, texts = random.Random(5), []
    for group in range(12):
        words = prose(80, group).split()
        for _ in range(6):
            changed = [w if pick.random() > 0.02 * (group % 5) else "edit" + str(pick.random())[2:6] for w in words]
            texts.append(" ".join(changed))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_short_texts_are_linked_when_two_of_their_shingles_share_a_bin(spark):
    rows = [(i + part, " ".join(f"{letter}{i}" for letter in "abcdefgh"[: 8 - part])) for i in (1581, 1657, 1995) for part in (0, 1)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i + part: i for i in (1581, 1657, 1995) for part in (0, 1)}


def test_short_texts_that_begin_alike_are_not_gathered(spark, monkeypatch):
    # Made-up comments with a common opening; the groups that are compared exactly must stay as small as the true ones.
    pick = random.Random(6)
    texts = ["thanks for this great article about " + " ".join(f"w{pick.randint(0, 5000)}" for _ in range(pick.randint(3, 5))) for _ in range(12_000)]
    groups_seen = []
    found = near_module.components

    def watched(edges, *names):
        joined = found(edges, *names)
        groups_seen.append(joined.groupBy("root").count().agg(F.max("count")).first()[0] or 0)
        return joined

    monkeypatch.setattr(near_module, "components", watched)
    near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert max(groups_seen) <= 4


def test_one_of_each_group_stays_with_all_columns(docs):
    left = keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 3, 4, 5, 6, 7, 9, 10, 11, 20]


def test_rows_with_missing_or_repeated_ids_are_judged_by_their_texts(spark):
    base = prose(100, 1)
    edited, other, third = base + " end", prose(100, 2), prose(100, 3)
    rows = [(5, base), (6, edited), (6, other), (None, base), (None, third), (None, third), (7, None), (7, None)]
    left = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(left.collect(), key=str) == sorted([(5, base), (6, other), (None, third), (7, None), (7, None)], key=lambda r: f"Row(doc_id={r[0]}, text={r[1]!r})")


def test_texts_that_share_an_id_are_not_taken_for_each_other(spark):
    base, other = prose(100, 1), prose(100, 2)
    close = " ".join(base.split()[:80] + prose(25, 4).split())
    docs = spark.createDataFrame([(3, base), (3, close), (8, other), (9, other + " end"), (9, base)], "doc_id long, text string")
    assert sorted({(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}) == [(3, 3), (8, 8), (9, 3), (9, 8)]


def test_a_text_that_most_rows_hold_keeps_its_group(spark):
    common = prose(60, 1)
    rows = [(i, common) for i in range(3000)] + [(i, prose(60, i)) for i in range(3000, 6000)] + [(9000, common + " end"), (9001, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i < 3000 or i == 9000 else i for i, _ in rows}


@pytest.mark.parametrize("linked,most", [("true", 3), ("abs(a.node - b.node) in (0, 1)", 60), ("a.node % 3 = b.node % 3", 60)])
def test_groups_larger_than_a_cell_are_connected_as_if_compared_whole(spark, linked, most):
    # Two large groups and a small one; what is linked differs from case to case.
    sizes = {1: 400, 2: 130, 3: 7}
    members = spark.createDataFrame([(g, 1000 * g + i, n) for g, n in sizes.items() for i in range(n)], "g long, node long, n long")
    compared = []

    def compare(cells):
        compared.append(cells.count())
        assert cells.groupBy("g", "cell").count().agg({"count": "max"}).first()[0] <= 80
        pairs = cells.alias("a").join(cells.alias("b"), F.expr(f"a.g = b.g and a.cell = b.cell and a.node < b.node and {linked}"))
        return pairs.select(F.col("a.node").alias("hub"), F.col("b.node").alias("node"))

    found = {r.node: r.root for r in components(groups.link_within(members, "g", 20, compare)).collect()}
    pairs = members.alias("a").join(members.alias("b"), F.expr(f"a.g = b.g and a.node < b.node and {linked}"))
    whole = {r.node: r.root for r in components(pairs.select(F.col("a.node").alias("hub"), F.col("b.node").alias("node"))).collect()}
    assert found == whole and sum(compared) <= most * sum(sizes.values())


def test_components_of_a_long_chain_and_a_star(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)], "hub long, node long")
    assert {r.node: r.root for r in components(edges).collect()} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_components_are_the_same_when_rows_are_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(connected, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(connected, "TASK_EDGES", 10)
    test_components_of_a_long_chain_and_a_star(spark)


def test_values_for_few_rows_come_to_the_rows(spark):
    rows = spark.range(100, numPartitions=3).withColumn("key", F.col("id") % 5)
    joined = connected.join_spread(rows, rows.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last")), "key", "n", 100)
    assert joined.rdd.getNumPartitions() == 3
    assert sorted((r.id, r.last) for r in joined.collect()) == [(i, 95 + i % 5) for i in range(100)]


def test_contamination_matches_a_plain_search(spark):
    item = prose(25, 8)
    words = item.split()
    texts = [f"{prose(30, 9)} {' '.join(words[4:16]).upper()}, {prose(5, 10)}", " ".join(words[:9]), item + " " + item, "short ITEM here", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (12, "short item"), (13, "")], "item_id int, text string")
    found = {r.doc_id: r for r in find_contamination(docs, benchmark).collect()}
    assert [found[i].n_hit for i in range(5)] == [12, 0, 50, 2, 0]
    assert found[0].longest_match == 12 and found[3].items_sha256 == hashlib.sha256(b"12").hexdigest()
    assert [r.doc_id for r in remove_contaminated(docs, benchmark).collect()] == [1, 4]


def test_passages_of_items_without_an_id_are_found(spark):
    docs = spark.createDataFrame([(1, "some words and a secret answer"), (2, "other words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "secret answer"), (3, "not there")], "item_id int, text string")
    found = {r.doc_id: (r.n_hit, r.n_items, r.contaminated, r.longest_match) for r in find_contamination(docs, benchmark).collect()}
    assert found == {1: (2, 0, True, 2), 2: (0, 0, False, 0)}
    assert [r.doc_id for r in remove_contaminated(docs, benchmark).collect()] == [2]


def test_mix_meets_capped_targets(spark):
    rows = [(i, prose(10 + i % 7, i), "a" if i < 2 else "b" if i < 1500 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        source = rows[r.doc_id][2]
        size[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    assert target["a"] == 2 * size["a"]
    left = 1.5 * sum(size.values()) - target["a"]
    assert target["b"] == pytest.approx(min(2 * size["b"], left * 2 / 3)) and sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 1 for s in size)
    assert sorted(mix_sources(docs.repartition(7)).collect()) == sorted(found)
    assert mixed_documents(docs).columns == docs.columns


def test_a_mix_holds_whole_documents_with_and_without_ids(spark):
    rows = [(i if i % 3 else None, prose(20, i), "a") for i in range(300)] + [(1, prose(20, 1000), "a")] * 2
    found = collections.Counter(r.text for r in mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect())
    assert sum(found.values()) == pytest.approx(1.5 * len(rows), abs=2)
    assert set(found) == {text for _, text, _ in rows} and all(1 <= found[text] <= 2 for _, text, _ in rows[:300])


def test_shards_fit_unless_a_document_alone_does_not(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(2000)] + [(5000, "y" * 9000)] + [(7, "z" * 40)] * 500, "doc_id long, text string")
    shards = collections.defaultdict(list)
    for r in assign_shards(docs, limit=3000).collect():
        shards[r.shard].append(r.n_bytes)
    assert sum(map(len, shards.values())) == 2501
    assert all(sum(sizes) <= 3000 or len(sizes) == 1 for sizes in shards.values())
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_rules_find_what_sets_bad_documents_apart(spark):
    rows = [(i, prose(80, i) if i % 4 else "### ".join(prose(80, i).split())) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality")).where("doc_id < 400")
    found = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert sum(found[i].kept == bool(i % 4) for i in range(400, 600)) >= 196
    text = rows[8][1]
    assert (found[8].n_words, found[8].n_symbols, found[8].word_chars) == (80, 237, len(text.replace(" ", "")))
    assert keep_good(docs, labels).count() == sum(r.kept for r in found.values())


def test_repeated_words_and_lines_are_counted(spark):
    text = "a b c d a b c\nx y\nx y\n \n"
    row = judge_quality(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")).first()
    assert (row.n_words, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (11, 1, 6, True)


def test_repeated_words_count_when_another_window_has_a_similar_hash(spark):
    # The hashes of "w2258 x y" and "w209173 x y" begin with the same 36 bits.
    docs = spark.createDataFrame([(1, "w2258 x y w209173 x y w2258 x y")], "doc_id long, text string")
    assert judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).first().n_repeat_words == 6


def test_patterns_match_plain_regular_expressions():
    def plain(text):
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        return sorted(found)

    pick = random.Random(1)
    for _ in range(20_000):
        text = "".join(pick.choice("a.1@+- (25") for _ in range(pick.randint(1, 30)))
        assert [s for s in pattern_spans(text) if s[1] != 2] == plain(text)
    # A made-up card number with a valid check digit, and the same with a wrong one.
    assert listed(pattern_spans("é 4111 1111 1111 1111.")) == "card:2:21" and pattern_spans("4111 1111 1111 1112") == []


def test_found_spans_join_the_patterns_where_they_touch_none():
    pick = random.Random(8)
    text = "1" * 400
    for _ in range(500):
        spans = [(start, pick.randint(1, 3), start + pick.randint(12, 40)) for start in (pick.randint(0, 350) for _ in range(pick.randint(0, 12)))]
        cut = pick.randint(0, len(spans))
        kept = spans[:cut]
        for span in sorted(spans[cut:]):
            if all(span[2] <= start or span[0] >= end for start, _, end in kept):
                kept.append(span)
        assert merged(text, spans[:cut], spans[cut:]) == sorted(kept)
    many = [(20 * i, 3, 20 * i + 15) for i in range(100_000)]
    start = time.perf_counter()
    assert len(merged("1" * 2_000_000, many[::2], many[1::2])) == 100_000
    assert time.perf_counter() - start < 10


def test_segments_match_their_definition():
    pick = random.Random(2)
    for _ in range(300):
        scores = [pick.choice([-3, -2, -1, 1, 2, 4]) for _ in range(pick.randint(1, 14))]

        def split(low, high):
            """The best part of a range, shortest first, then the same on both sides of it."""
            options = [(-sum(scores[a:b]), b - a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
            if not options or min(options)[0] >= 0:
                return []
            best, _, a, b = min(options)
            return split(low, a) + [-best] + split(b, high)

        assert sum(s for _, _, s in maximal_segments(np.array(scores, float))) == pytest.approx(sum(split(0, len(scores))))


def test_segments_of_a_very_long_text_take_linear_time():
    start = time.perf_counter()
    assert len(maximal_segments(np.tile([1.0, -2.0], 100_000))) == 100_000
    assert time.perf_counter() - start < 10


@pytest.mark.parametrize("operator, label", [(score_toxicity, "toxic"), (score_quality, "quality")])
def test_scores_hold_on_unseen_documents(spark, data_root, operator, label):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.col("doc_id") % 4 == 0
    found = operator(docs, labels.where(~unseen)).join(labels.where(unseen), "doc_id").collect()
    assert sum(r.predicted == r[label] for r in found) >= 0.93 * len(found)


def test_long_texts_are_learned_from_over_their_whole_length(spark):
    # Made-up texts, one of them long, whose last part alone says what it is about.
    rows = [(1, "a" * 500_000 + "z" * 100_000, 1), (2, "short", 0), (2, "again", 0), (3, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = labelled_texts(docs, docs, "doc_id", "text", "quality", 10).to_pydict()
    assert found["label"] == [1, 0] and found["text"][1] == "again"
    assert len(found["text"][0]) < 51_000 and 0.1 < found["text"][0].count("z") / 50_000 < 0.25


def test_languages_hold_on_unseen_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = predict_languages(docs, docs.where("doc_id % 2 = 0")).join(docs.where("doc_id % 2 = 1"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {r.lang_pred for r in predict_languages(odd, docs).collect()} == {"und"}
