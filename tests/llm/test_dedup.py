"""Exact, near and passage duplicates against plain versions."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from corpus import ODD, PROSE, documents

from sequin.llm import columns, exact_dedup, queries, repeated_text, simhash


def _key(row):
    return tuple((v is None, v) for v in row)


def test_exact_groups_match_reference_sql(spark, data_root):
    import duckdb

    folder = os.path.join(data_root, "odd")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        expected = db.execute(exact_dedup.EXACT_GROUPS_SQL).fetchall()
    found = [tuple(r) for r in queries.exact_duplicates(spark, folder).collect()]
    assert sorted(found, key=_key) == sorted(expected, key=_key)


def test_exact_dedup_keeps_one_row_of_each_text(spark):
    # Blanks at the end of a text count, so document 5 is no copy of 4.
    docs = documents(spark, ODD)
    groups = exact_dedup.exact_groups(docs).collect()
    assert len(groups) == len(ODD) and sum(r.kept for r in groups) == 7
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 7]
    assert exact_dedup.without_exact_copies(docs.limit(0)).count() == 0


def test_dedup_keeps_columns_of_any_name(spark):
    docs = documents(spark, ODD).withColumnsRenamed({"row": "text_digest", "spans": "_text_digest", "source": "doc", "lang": "id"})
    for without_copies in (exact_dedup.without_exact_copies, simhash.without_near_copies):
        kept = without_copies(docs)
        assert kept.columns == docs.columns and {r._text_digest for r in kept.collect()} == {"s"}


def test_exact_groups_of_copies_in_many_runs(spark):
    docs = documents(spark, [(i, "same" if i % 3 else f"text {i}") for i in range(300)]).repartition(40)
    found = exact_dedup.exact_groups(docs).collect()
    assert {(r.keep_id, r.group_size) for r in found if r.doc_id % 3} == {(1, 200)}
    assert all(r.keep_id == r.doc_id and r.group_size == 1 and r.kept for r in found if r.doc_id % 3 == 0)
    assert sum(r.kept for r in found) == 101


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    for _, text in ODD:
        assert simhash.fingerprint(text) == _plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 2, 3])
@pytest.mark.parametrize("tile", [simhash.TILE, 50])
def test_links_connect_exactly_the_close_fingerprints(spark, monkeypatch, max_bits, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = np.random.default_rng(max_bits)
    flips = np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, (400, 3)).astype(np.uint64), axis=1)
    prints = np.unique(rng.integers(0, 1 << 63, 8, dtype=np.uint64)[rng.integers(0, 8, 400)] ^ flips)
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    pairs = [tuple(r) for r in simhash.links(frame, max_bits).collect()]
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    close = np.bitwise_count(prints[:, None] ^ prints[None]) <= max_bits
    assert all(close[place[a], place[b]] for a, b in pairs)
    assert _groups(len(prints), [(place[a], place[b]) for a, b in pairs]) == _groups(len(prints), np.argwhere(close))


def _groups(n, pairs):
    group = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_near_groups_handle_odd_rows(spark):
    docs = documents(spark, ODD)
    found = {(r.doc_id, r.component_id) for r in simhash.near_groups(docs).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)} <= found
    assert simhash.without_near_copies(docs.limit(0)).count() == 0


def test_near_dedup_keeps_one_row_of_each_group(spark):
    other = " ".join(hashlib.sha256(bytes([n])).hexdigest()[:9] for n in range(40))
    third = " ".join(reversed(other.split()))
    rows = [(None, PROSE), (None, other), (1, third), (1, other), (2, third + " "), (3, other.upper()), (1, third)]
    docs = documents(spark, rows)
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, PROSE), (1, third), (1, other)])


def _plain_removal(texts, width=200):
    windows = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    kept = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - width + 1):
            if windows[t[i : i + width]] > 1:
                gone[i : i + width] = True
        kept.append(bytes(np.frombuffer(t, np.uint8)[~gone]))
    return kept


@pytest.mark.parametrize("crowd", [repeated_text.CROWD, 2])
def test_repeated_passages_are_removed(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    passage = " ".join(hashlib.sha256(bytes([n])).hexdigest() for n in range(5))
    texts = [PROSE + passage, passage[3:], passage + "é" + passage, "a" * 450, "ab" * 150, None, "", PROSE, "b" * 199]
    texts += [f"{n}{passage[n:]}{PROSE}{n}" for n in range(12)]
    found = repeated_text.without_repeats(documents(spark, enumerate(texts))).collect()
    expected = _plain_removal([(t or "").encode() for t in texts])
    assert {r.doc_id: bytes(r.kept) for r in found} == dict(enumerate(expected))
    assert repeated_text.without_repeats(documents(spark, [(1, None)]).limit(0)).count() == 0


@pytest.mark.parametrize("numbered", [True, False])
def test_passages_are_cut_from_their_own_documents_in_any_splits(spark, tmp_path, numbered):
    passage = " ".join(hashlib.sha256(bytes([n])).hexdigest() for n in range(5))
    ends = "ghijklmnopqr"
    texts = [end + passage * (n % 2) + end for n, end in enumerate(ends)]
    documents(spark, enumerate(texts)).repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "64k")
        docs = queries.documents(spark, str(tmp_path))
        found = repeated_text.without_repeats(columns.with_file_rows(docs), row="row") if numbered else repeated_text.without_repeats(docs)
        # The rest is planned later, with other splits.
        spark.conf.set(size, "1g")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        kept = {r.doc_id: bytes(r.kept).decode() for r in found.collect()}
    finally:
        spark.conf.set(size, before)
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert kept == {n: end + end for n, end in enumerate(ends)}
