"""Exact deduplication agrees with grouping by whole text, also when tables overflow."""

from __future__ import annotations

import hashlib
import re

import pytest

from fareway.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

TEXTS = ["a b", "a  b", "a\n\tb", " a b", "a b ", "", None, " ", "\n", "é b", "a b", "long " * 40_000, "long\t" * 40_000, *(f"text {i % 37}" for i in range(200))]


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    found = []
    for text, ids in groups.items():
        named = [i for i in ids if i is not None]
        keep = min(named) if named else None
        for nth, doc_id in enumerate(sorted(ids, key=lambda i: (i is None, i or 0))):
            found.append((doc_id, keep, len(ids), nth == 0, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("table_bytes", [1, 5_000, 1 << 26])
def test_matches_grouping_by_text(spark, table_bytes):
    rows = [(n * 7 % 1000, text) for n, text in enumerate(TEXTS)]
    rows += [rows[0], rows[0], (None, "a b"), (None, "only without id"), (None, "only without id")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, keep_id string, n int").repartition(5)
    found = exact_duplicates(docs, table_bytes=table_bytes)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((tuple(row) for row in found.collect()), key=str) == brute_force(rows)


def test_ids_may_be_text_and_tables_empty(spark):
    docs = spark.createDataFrame([("b", "x"), ("a", "x"), ("c", "y")], "doc_id string, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_duplicates(docs).collect()} == {("a", "a", True), ("b", "a", False), ("c", "c", True)}
    assert sorted(r.doc_id for r in drop_exact_duplicates(docs).collect()) == ["a", "c"]
    assert exact_duplicates(docs.where("false")).count() == 0
