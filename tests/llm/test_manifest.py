"""The manifest against a plain tree over small rows."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from sequin.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, tree string, place long, node long"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, run):
    """The top of a tree, and for each leaf the siblings on its way there, level by level."""
    ways = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + run, len(nodes))) for k in range(0, len(nodes), run)]
        for members in runs:
            for m in members:
                for leaf in under[m]:
                    ways[leaf] += [nodes[s] for s in members if s != m]
        under = [[leaf for m in members for leaf in under[m]] for members in runs]
        nodes = [hashed(*[nodes[m] for m in members]) for members in runs]
    return nodes[0], ways


def plain_manifest(rows, run):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, hashed(*map(field, row[:5]))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: sorted(groups[g]) for g in names}
    trees = {g: plain_tree([leaf for *_, leaf in leaves[g]], run) for g in names}
    root, upper = plain_tree([trees[g][0] for g in names], run)
    found = [
        (doc_id if known else None, leaf, trees[g][0], root, "".join(way + upper[i]))
        for i, g in enumerate(names)
        for (known, doc_id, leaf), way in zip(leaves[g], trees[g][1])
    ]
    return sorted(found, key=str)


@pytest.mark.parametrize("run", [2, 3])
def test_manifest_equals_a_plain_tree(spark, run):
    rows = []
    # Groups of one document up to three full levels, a null, an empty and a non-ASCII name.
    for source, count in [(None, 5), ("", 1), ("a", 28), ("B", 9), ("é", 2), ("z", 3), ("-", 10)]:
        for _ in range(count):
            n = len(rows)
            text = [None, "", "a\nb", "é" * (n % 7), "x:y-"][n % 5]
            rows.append((n * 37 % 101, source, [None, "en"][n % 2], len(text or ""), text, "t", 0, 0))
    rows += [rows[3], rows[3], rows[20], (None, "a", None, None, None, None, None, None)]
    Random(5).shuffle(rows)
    found = manifest.dataset_manifest(spark.createDataFrame(rows, COLUMNS).repartition(5), run=run).select(
        "doc.doc_id", "leaf", "subroot", "root", manifest.siblings(F.col("proof")).alias("siblings"),
        manifest.folded(F.col("leaf"), F.col("proof")).alias("folded"),
    ).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == plain_manifest(rows, run)
    assert {r["folded"] for r in found} == {found[0]["root"]}


def test_a_changed_document_leads_to_another_root(spark):
    docs = spark.createDataFrame([(i, "s", "en", 3, f"t{i}", "", 0, 0) for i in range(7)], COLUMNS)
    changed = F.when(F.col("doc_id") == 4, "other").otherwise(F.col("text"))
    received = manifest.record_digest(*[changed if f == "text" else F.col(f) for f in manifest.FIELDS])
    sealed = manifest.dataset_manifest(docs, carried=[received.alias("received")])
    bad = sealed.where(manifest.folded(F.col("doc.received"), F.col("proof")) != F.col("root"))
    assert [r["doc_id"] for r in bad.select("doc.doc_id").collect()] == [4]


def test_an_empty_table_has_no_rows(spark):
    assert manifest.dataset_manifest(spark.createDataFrame([], COLUMNS)).count() == 0
