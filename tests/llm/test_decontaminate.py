"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import hashlib

from marquee.llm import decontaminate
from tests.llm.made_up import documents, odd_rows, prose, words_of


def expected(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    windows = {}
    for item, text in items:
        words = words_of(text)
        width = min(13, len(words))
        for i in range(len(words) - width + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + width]), set()).add(str(item))
    widths, rows = {len(w) for w in windows}, []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for width in widths:
            for i in range(len(words) - width + 1):
                if items_of := windows.get(tuple(words[i:i + width])):
                    hit.update(range(i, i + width))
                    found |= items_of
        sha = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        rows.append((doc_id, len(words), len(hit), len(found), sha, bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(rows, key=repr)


def test_stored_documents(spark, medium_root):
    docs = [tuple(r) for r in spark.read.parquet(f"{medium_root}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{medium_root}/benchmark.parquet").select("item_id", "text").collect()]
    found = sorted(map(tuple, decontaminate.scan_for_benchmarks(spark, medium_root).collect()), key=repr)
    wanted = expected(docs, items)
    assert found == wanted and any(r[-1] for r in wanted)


def test_odd_rows(spark):
    item = prose(20, 30)
    docs = [*odd_rows(), (50, f"{prose(21, 100)} {item}! {prose(22, 100)}"), (51, f"{prose(21, 2000)} {item}"), (52, "So WORD it is.")]
    items = [(1, item), (1, item), (2, "word"), (3, None), (4, " ... "), (None, "東京 city"), (5, prose(20, 60))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.find_passages(documents(spark, docs), benchmark)
    got = sorted(((r.row.doc_id, len(r.words), r.n_hit, len(r["items"])) for r in found.collect()), key=repr)
    assert got == sorted((r[:4] for r in expected(docs, [x for x in items if x[0]])), key=repr)
    kept = decontaminate.remove_documents(documents(spark, docs), benchmark)
    assert kept.columns == documents(spark, []).columns
    assert {50, 4, 5, 6, 52}.isdisjoint(r.doc_id for r in kept.collect())
    texts = {r.doc_id: r.text for r in decontaminate.remove_passages(documents(spark, docs), benchmark).collect()}
    assert texts[50] == f"{prose(21, 100)} {prose(22, 100)}" and texts[52] == "So it is." and texts[7] == prose(2, 40)


def test_no_rows(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate.remove_documents(documents(spark, odd_rows()), none).count() == len(odd_rows())
    assert decontaminate.find_passages(documents(spark, []), none).count() == 0


def test_large_benchmark_is_joined_by_shuffling(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "TABLE_WINDOWS", 0)
    item = prose(20, 30)
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    assert [r.n_hit for r in decontaminate.find_passages(documents(spark, [(1, f"x {item} y")]), benchmark).collect()] == [30]
