"""Prefix nodes equal those of a dictionary of all prefixes, however the conversations are spread over partitions."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from marquee.llm import prefix_trie
from marquee.llm.prefix_trie import LeastOf, prefix_nodes

SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, depth int, key string, chars int, home int"


def every_prefix(conversations: list[tuple]) -> list[tuple]:
    chats = [(c, [(role or "", text or "") for role, text in turns or []]) for c, turns in conversations]
    members: dict[tuple, list] = {}
    for c, turns in chats:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((c, len(turns)))
    least = {p: min((c for c, _ in m if c is not None), default=None) for p, m in members.items()}
    children: dict[tuple, list] = {p: [] for p in members}
    for p in members:
        if p:
            children[p[:-1]].append(p)
    below, rows = {}, []
    for p in sorted(members, key=len, reverse=True):
        leaves = sum(below[x][0] for x in children[p]) or 1
        saved = sum(below[x][1] for x in children[p]) + ((len(members[p]) - 1) * len(p[-1][1]) if p else 0)
        below[p] = leaves, saved
        ends = sorted((c for c, n in members[p] if n == len(p)), key=lambda c: (c is not None, c))
        digest = hashlib.sha256(",".join("" if c is None else str(c) for c in ends).encode()).hexdigest()
        rows.append((least[p], len(p), least[p[:-1]] if p else None, len(members[p]), len(children[p]), leaves, saved, digest))
    return rows


def made_up_chats(seed: int, n: int) -> list[tuple]:
    """Invented conversations: a third of them equal, many with a common beginning, some without turns."""
    draw = random.Random(seed)
    common = [("user", "hello"), ("assistant", "good day"), ("user", "東京 <|end|>")]
    rows = [(i, common) for i in range(0, n, 3)]
    for i in range(n):
        if i % 3:
            own = [(draw.choice(["user", "assistant", None]), draw.choice(["yes", "no", "", None, "maybe"])) for _ in range(draw.randint(0, 4))]
            rows.append((i, common[:draw.randint(0, 3)] + own))
    return [*rows, (None, common), (None, None), (n, None), (n, common), (n + 1, [("user", "x" * 3)] * 2000)]


def as_sorted(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: (r[1], repr(r)))


def test_equals_a_dictionary_of_prefixes(spark):
    rows = made_up_chats(1, 300)
    table = spark.createDataFrame([(c, t, 1, "k", 2, 3) for c, t in random.Random(2).sample(rows, len(rows))], SCHEMA)
    assert as_sorted(prefix_nodes(table).collect()) == as_sorted(every_prefix(rows))


def test_prefix_that_fills_several_partitions(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PARTITION_TURNS", 20)
    monkeypatch.setattr(prefix_trie, "BROADCAST_PREFIXES", 0)
    rows = [(i, [("user", "a"), ("assistant", "b")] + [("user", str(i))] * (i % 4 == 0)) for i in range(150)]
    table = spark.createDataFrame([(c, t, 1, "k", 2, 3) for c, t in rows], SCHEMA)
    assert as_sorted(prefix_nodes(table).collect()) == as_sorted(every_prefix(rows))


def test_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ranges_of_a_sparse_table():
    values = np.random.default_rng(3).integers(0, 5, 37)
    least = LeastOf(values)
    first, last = np.triu_indices(len(values))
    assert least.between(first, last).tolist() == [values[a:b + 1].min() for a, b in zip(first, last, strict=True)]
    for step in (1, -1):
        for bound in range(6):
            for start in range(len(values)):
                run = 0
                while 0 <= start + step * run < len(values) and values[start + step * run] >= bound:
                    run += 1
                assert least.reach(np.array([start]), np.array([bound]), step)[0] == run
