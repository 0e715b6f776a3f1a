"""Counters kept over many micro-batches equal a count over all documents at once, for every order of the filters."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from marquee.llm.filter_audit import count_failures, document_stream, effects_by_order
from marquee.session import scratch_path
from tests.llm.made_up import odd_rows, prose

SCHEMA = "doc_id bigint, text string, lang string, digest string, mask int, part string"


def failed(text: str, repeat: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             re.search(r"[#$%&*|]", text), repeat]
    return "".join(name for name, fails in zip("ABCDE", tests, strict=True) if fails)


def effects(docs: list[tuple], labels: dict) -> set[tuple]:
    """Every order applied filter by filter."""
    least: dict[str, int] = {}
    for i, text, _ in docs:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    sets = [(lang or "", failed(text or "", i is not None and i > least[text or ""]), labels.get(i, (0, 0))) for i, text, lang in docs]
    rows, removed_by = [], Counter()
    for part in {s[0] for s in sets}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left, gone = [s for s in sets if s[0] == part], []
            for step, name in enumerate(order, 1):
                out = [s for s in left if name in s[1]]
                redundant = sum(name in s[1] for s in gone)
                left, gone = [s for s in left if name not in s[1]], gone + out
                removed_by[part, name] += len(out)
                unique = sum(s[0] == part and s[1] == name for s in sets)
                rows.append((part, order, step, len(left), len(out), redundant, unique, sum(s[2][0] for s in out), sum(s[2][1] for s in out)))
    return {(*r, removed_by[r[0], r[1][r[2] - 1]]) for r in rows}


def test_smaller_ids_that_arrive_later(spark):
    draw = random.Random(5)
    texts = [prose(1, 120), prose(2, 30), "SHOUTED #1", "word " * 150, "", None, prose(3, 101)]
    docs = [(i, draw.choice(texts), draw.choice(["en", "de", None])) for i in range(80, 0, -1)]
    docs += [(i, text, "fr") for i, text in odd_rows()]
    folder = scratch_path(spark, "audited")
    labels = {i: (i % 3 == 0, i % 7 == 0) for i in range(0, 90, 2)}
    stored = spark.createDataFrame([(i, int(q), int(t), "x") for i, (q, t) in labels.items()] * 2, "doc_id bigint, quality int, toxic int, part string")

    def write(rows: list[tuple]) -> None:
        spark.createDataFrame([(*r, "d", 9, "p") for r in rows], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/documents.parquet")

    for n in range(0, 60, 20):
        write(docs[n:n + 20])
    read = lambda: count_failures(document_stream(spark, f"{folder}/documents.parquet", 2), stored, f"{folder}/state")
    assert {tuple(r) for r in effects_by_order(read()).collect()} == effects(docs[:60], labels)
    # Files that arrive after a stop change the counters that were kept.
    write(docs[60:])
    assert {tuple(r) for r in effects_by_order(read()).collect()} == effects(docs, labels)


def test_no_documents(spark):
    folder = scratch_path(spark, "audited")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert effects_by_order(count_failures(document_stream(spark, f"{folder}/documents.parquet"), labels, f"{folder}/state")).count() == 0
