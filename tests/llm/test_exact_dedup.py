"""Exact repeats against a dictionary of texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np

from marquee.llm import exact_dedup
from tests.llm.made_up import documents, odd_rows, prose


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for i, text in rows:
        groups[lower(text)].append(i)
    winner = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, winner[lower(t)], len(groups[lower(t)]), i == winner[lower(t)], hashlib.sha256(lower(t).encode()).hexdigest()) for i, t in rows), key=repr)


def test_stored_documents(spark, medium_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium_root}/documents.parquet").select("doc_id", "text").collect()]
    found = sorted(map(tuple, exact_dedup.deduplicate_documents(spark, medium_root).collect()), key=repr)
    assert found == expected(rows) and any(not r[3] for r in found)


def test_odd_rows_and_no_rows(spark):
    rows = odd_rows()
    kept = exact_dedup.keep_one(documents(spark, rows))
    assert kept.columns == documents(spark, []).columns
    assert sorted(lower(r.text) for r in kept.collect()) == sorted({lower(t) for _, t in rows})
    assert {5, 4}.isdisjoint(r.doc_id for r in kept.collect())
    assert exact_dedup.keep_one(documents(spark, [])).count() == 0


def test_history(spark):
    """Texts seen before are repeats; new ones are grouped among themselves."""
    history = documents(spark, [(1, "Old"), (2, "old"), (3, "other")])
    docs = documents(spark, [(10, "OLD"), (11, "new"), (12, "New"), (13, None)])
    found = {r.id: (r.winner, r.copies) for r in exact_dedup.resolve(docs, history).collect()}
    assert found == {10: (2, 2), 11: (12, 2), 12: (12, 2), 13: (13, 1)}


def test_hot_bucket_is_sliced(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SLICE_ROWS", 50)
    monkeypatch.setattr(exact_dedup, "BUCKET_TEXTS", 20)
    rows = [(i, "copy" if i % 2 else prose(i, 3)) for i in range(400)]
    found = exact_dedup.resolve(documents(spark, rows)).collect()
    assert len(found) == 400 and {(r.winner, r.copies) for r in found if r.id % 2} == {(399, 200)}


def test_groups_stay_small_whatever_the_history(spark, monkeypatch):
    """Many new texts, and one new text copied often, are looked up in small groups."""
    monkeypatch.setattr(exact_dedup, "SLICE_ROWS", 50)
    monkeypatch.setattr(exact_dedup, "BUCKET_TEXTS", 20)
    look_up = exact_dedup._look_up_bucket

    def bounded(rows, index):
        assert len(rows) <= 120, len(rows)
        return look_up(rows, index)

    monkeypatch.setattr(exact_dedup, "_look_up_bucket", bounded)
    rows = [(i, "copy" if i % 2 else f"text {i}") for i in range(400)]
    for history in ([], [(1000, "text 2")]):
        found = {r.id: (r.winner, r.copies) for r in exact_dedup.resolve(documents(spark, rows), documents(spark, history)).collect()}
        assert len(found) == 400 and found[1] == (399, 200) and found[4] == (4, 1)
        assert found[2] == ((1000, 1) if history else (2, 1))


def test_perfect_hash_is_minimal():
    digests = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(5000)), np.uint8).reshape(-1, 32)
    bits, levels = exact_dedup.perfect_hash(digests)
    assert sorted(exact_dedup.slots_of(digests, bits, levels)) == list(range(5000))
