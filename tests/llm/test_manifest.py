"""The manifest against a plain tree in Python."""

import hashlib
import zlib

import pytest

from basketry.llm.jobs import manifest_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, more=0):
    doc_id, text, lang, source, n_chars = row
    values = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The top of a tree and each leaf's siblings as (before, after), lowest first."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            sibling = nodes[other] if other < len(nodes) else ""
            steps[i].append((sibling, "") if place % 2 else ("", sibling))
            at[i] = place // 2
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], steps


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(r))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = [tree([leaf(r) for r in groups[n]]) for n in names]
    root, crown = tree([top for top, _ in trees])
    out = []
    for name, (top, steps), above in zip(names, trees, crown):
        for row, own in zip(groups[name], steps):
            path = own + above
            node = leaf(row, more=zlib.crc32(str(row[0]).encode()) % 7 == 0)
            for before, after in path:
                node = digest(before + node + after)
            out.append((row[0], leaf(row), top, root, digest("".join(b + a for b, a in path)), node, node == root))
    return sorted(out)


@pytest.mark.parametrize("sizes", [[1], [2, 1], [17, 1, 3], [300, 16, 33, 5, 1]], ids=str)
def test_manifest_equals_a_plain_tree(spark, scratch, sizes):
    names = [None, "en", "é", "", "fr"]
    rows = [(1000 * g + i, None if i % 5 == 4 else f"text é {i}", names[g], None if i % 3 else "web", None if i % 4 == 3 else i) for g, n in enumerate(sizes) for i in range(n)]
    rows += rows[:1] * 2
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    found = sorted(map(tuple, manifest_proofs(spark, scratch).collect()))
    assert found == expected(rows)
    assert not all(r[-1] for r in found) or len(rows) < 7


def test_an_empty_table_has_no_proofs(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert manifest_proofs(spark, scratch).collect() == []
