"""Token files give back every id, whole and in parts."""

from __future__ import annotations

import tempfile

import numpy as np

from marquee.llm import token_files
from marquee.llm.tokens import vocabulary_path
from tests.llm.made_up import documents, odd_rows
from tests.llm.test_packing import encoded


def check(rows: list[tuple], found: list) -> None:
    found = sorted(found, key=lambda r: r.start)
    ids = [encoded(t) for _, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))]
    assert [r.start for r in found] == (np.cumsum([0, *map(len, ids)])[:-1] // 4).tolist()
    assert [bytes(r.ids) for r in found] == ids and [4 * r.n_tokens for r in found] == list(map(len, ids))


def test_round_trip(spark, small_root):
    docs, path = spark.read.parquet(f"{small_root}/documents.parquet"), tempfile.mkdtemp(prefix="token-files-") + "/files"
    token_files.write_token_files(docs, path, vocabulary_path())
    check([tuple(r) for r in docs.select("doc_id", "text").collect()], token_files.read_token_files(spark, path).collect())


def test_odd_rows_and_no_rows(spark):
    for rows in (odd_rows(), []):
        path = tempfile.mkdtemp(prefix="token-files-") + "/files"
        token_files.write_token_files(documents(spark, rows), path, vocabulary_path())
        check(rows, token_files.read_token_files(spark, path).collect())


def test_grammar_and_random_access():
    draw = np.random.default_rng(3)
    for ids in (draw.integers(0, 50, 5000), np.zeros(3000, int), np.tile([1, 2, 3, 1, 2], 900), draw.integers(0, 50_000, 10), np.zeros(0, int)):
        ids = ids.astype("<u4")
        symbols, rules, rounds = token_files.compress(ids, 50_257)
        assert (token_files.expand(symbols, rules, rounds, 50_257) == ids).all()
        lengths = token_files.rule_lengths(rules, rounds, 50_257)
        shard = {"symbols": symbols.astype("<u4").tobytes(), "symbol_bytes": 4, "rules": rules.tobytes(), "rounds": rounds,
                 "rule_lengths": lengths, "first_symbol": 50_257}
        assert len(symbols) <= len(ids)
        for start, stop in ((0, len(ids)), (len(ids) // 3, len(ids) // 2), (len(ids) - 1, len(ids))):
            if 0 <= start < stop:
                assert (token_files.read_span(shard, start, stop) == ids[start:stop]).all()
    assert len(token_files.compress(np.tile([1, 2, 3, 4], 4000).astype("<u4"), 10)[0]) < 200
