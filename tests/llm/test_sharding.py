"""Shards are even in every load, and no row is lost."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np

from marquee.llm import sharding
from tests.llm.made_up import documents, odd_rows, prose


def check_rows(rows: list[tuple], found: list) -> None:
    content = lambda t: ((t or "").encode(), )
    wanted = Counter((i, len(content(t)[0]) + 1, zlib.crc32(content(t)[0])) for i, t in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == wanted
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and set(slots) <= set(range(8))


def test_stored_documents(spark, medium_root):
    docs = spark.read.parquet(f"{medium_root}/documents.parquet").select("doc_id", "text")
    found = sharding.shard_documents(spark, medium_root).collect()
    check_rows([tuple(r) for r in docs.collect()], found)
    loads = np.zeros((8, 3))
    for r in found:
        loads[r.shard] += (r["size"], r.words, 1)
    assert (loads.max(axis=0) / loads.mean(axis=0) < 1.05).all()
    homes = defaultdict(set)
    for r in found:
        homes[r.text_crc32, r["size"]].add(r.shard)
    assert all(len(x) == 1 for x in homes.values())


def test_odd_rows_and_no_rows(spark):
    check_rows(odd_rows(), sharding.shard(documents(spark, odd_rows())).collect())
    assert sharding.shard(documents(spark, [])).count() == 0


def test_large_group_of_copies_is_split(spark):
    rows = [(i, "the same text" if i % 2 else prose(i, 30)) for i in range(2000)]
    found = sharding.shard(documents(spark, rows)).collect()
    check_rows(rows, found)
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) < 1.1 * sum(sizes.values()) / 8


def test_text_without_blanks_is_a_load(spark):
    """Long texts in a script without blanks between words are spread by their length."""
    rows = [(1, "two words"), (2, "東京は大きい都市です"), (3, "ภาษาไทย"), (4, "né à Paris")]
    assert {r.doc_id: r.words for r in sharding.shard(documents(spark, rows)).collect()} == {1: 2, 2: 10, 3: 7, 4: 3}


def test_placement_takes_the_best_fit():
    loads = np.array([[0.4, 0.1], [0.1, 0.4], [0.1, 0.4], [0.4, 0.1]])
    placed = sharding.place_lots(loads, 2)
    assert placed[0] != placed[3] and placed[1] != placed[2]
