"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from marquee.llm import near_dedup
from tests.llm.made_up import documents, odd_rows, prose, words_of


def shingles(text: str | None) -> frozenset:
    words = words_of(text)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def expected_classes(rows: list[tuple[int | None, str | None]], similarity: float = 0.8) -> list[int]:
    """The class of each row: rows linked by equal texts or by pairs that are similar enough."""
    texts = sorted({t or "" for _, t in rows})
    sets, holders, parent = [shingles(t) for t in texts], defaultdict(list), list(range(len(texts)))

    def top(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for i, own in enumerate(sets):
        shared = Counter(j for s in own for j in holders[s])
        for j, n in shared.items():
            if n >= similarity * (len(own) + len(sets[j]) - n) and top(i) != top(j):
                parent[top(i)] = top(j)
        for s in own:
            holders[s].append(i)
    at = {t: i for i, t in enumerate(texts)}
    return [top(at[t or ""]) for _, t in rows]


def same_partition(found: dict, expected: dict) -> bool:
    pairs = {(found[k], expected[k]) for k in expected}
    return found.keys() == expected.keys() and len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_classes_of_stored_documents(spark, medium_root):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{medium_root}/documents.parquet").select("doc_id", "text").collect()]
    expected = dict(zip((i for i, _ in rows), expected_classes(rows), strict=True))
    result = near_dedup.near_duplicate_documents(spark, medium_root).collect()
    assert same_partition({r.doc_id: r.class_id for r in result}, expected)
    sizes = Counter(r.class_id for r in result)
    assert all(r.class_size == sizes[r.class_id] for r in result)


def test_odd_rows(spark):
    rows = odd_rows()
    found = near_dedup.near_duplicate_classes(documents(spark, rows)).select("doc_id", "key", "root").collect()
    assert len(found) == len(rows)
    kept = near_dedup.keep_one(documents(spark, rows))
    assert kept.columns == documents(spark, rows[:1]).columns
    assert kept.count() == len(set(expected_classes(rows)))


def test_no_rows(spark):
    assert near_dedup.near_duplicate_classes(documents(spark, [])).count() == 0
    assert near_dedup.keep_one(documents(spark, [])).count() == 0


def test_group_whose_ends_differ(spark):
    """Each text differs a little from the next one; the whole chain is one class."""
    words, rows = prose(9, 200).split(), []
    for i in range(40):
        words[5 * i:5 * i + 1] = [f"changed{i}"]
        rows.append((i, " ".join(words)))
    rows += [(100 + i, prose(50 + i, 30) + " " + prose(9, 60)) for i in range(40)]  # a passage in common alone
    found = {r.doc_id: r.root for r in near_dedup.near_duplicate_classes(documents(spark, rows)).collect()}
    assert same_partition(found, dict(zip((i for i, _ in rows), expected_classes(rows), strict=True)))


def test_edits_that_are_only_like_their_original(spark):
    """A thousand edits of one text, each like the original but not like each other, are one class."""
    original, draw = prose(11, 204).split(), random.Random(12)
    rows = [(0, " ".join(original))]
    for i in range(1, 1001):
        words = list(original)
        for part in range(4):
            words[51 * part + draw.randint(5, 45)] = f"edit{i}x{part}"
        rows.append((i, " ".join(words)))
    found = near_dedup.near_duplicate_classes(documents(spark, rows)).collect()
    assert len(found) == 1001 and len({r.root for r in found}) == len(set(expected_classes(rows))) == 1


def test_weights_count_repeats(spark):
    phrase = prose(8, 6)
    rows = [(1, " ".join([phrase] * 3)), (2, " ".join([phrase] * 40))]
    roots = lambda weighted: {r.root for r in near_dedup.near_duplicate_classes(documents(spark, rows), weighted=weighted).collect()}
    assert len(roots(False)) == 1 and len(roots(True)) == 2
