"""Token-id files compressed by a grammar per shard, with random access to single documents.

Documents are written in ``doc_id`` order. A shard replaces its most frequent
pairs of neighbouring ids by new symbols, round after round; the pairs are its
rules. How many ids each symbol stands for is stored as well, so a document is
found by a running sum over the compressed symbols and only its part is expanded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tokens import encoder, vocabulary_path
from marquee.session import scratch_path
from marquee.sources.tables import read_table

SHARD_TOKENS = 1_000_000
PARTITION_BYTES = 32_000_000
ROUNDS = 8
RULES_PER_ROUND = 1800  # 8 rounds on a vocabulary of 50k still fit 16-bit symbols
LEAST_USES = 16
_CELLS = 1 << 18


def _frequent_pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The commonest pairs of neighbours, and the places where each of them begins (as pair number, or -1)."""
    left, right = ids[:-1].astype(np.int64), ids[1:].astype(np.int64)
    cell = (left * 0x9E3779B1 ^ right * 0x85EBCA77) >> 7 & (_CELLS - 1)
    counts = np.bincount(cell, minlength=_CELLS)
    # A pair occurs at most as often as its cell, so rare cells need no exact count.
    least = max(LEAST_USES, int(np.partition(counts, -RULES_PER_ROUND)[-RULES_PER_ROUND]))
    places = np.flatnonzero(counts[cell] >= least)
    pairs, which, uses = np.unique(left[places] << 32 | right[places], return_inverse=True, return_counts=True)
    chosen = np.flatnonzero(uses >= least)
    number = np.full(len(pairs), -1)
    number[chosen] = np.arange(len(chosen))
    at = np.full(len(left), -1)
    at[places] = number[which]
    return pairs[chosen], at


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by symbols from ``first_symbol`` on.

    Returns the compressed symbols, the rules (left, right per symbol) and the
    number of rules that each round added; rules only refer to earlier rounds.
    """
    rules, rounds = [], []
    for _ in range(ROUNDS):
        if len(ids) < 2:
            break
        pairs, at = _frequent_pairs(ids)
        if not len(pairs):
            break
        # Pairs that overlap form runs; every second one of a run is replaced.
        places = np.flatnonzero(at >= 0)
        run = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) > 1, np.arange(len(places)), 0))
        places = places[(np.arange(len(places)) - run) % 2 == 0]
        ids = ids.copy()
        ids[places] = first_symbol + at[places]
        keep = np.ones(len(ids), bool)
        keep[places + 1] = False
        ids = ids[keep]
        rules.append(np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1).astype("<u4"))
        rounds.append(len(pairs))
        first_symbol += len(pairs)
    return ids, np.concatenate(rules) if rules else np.zeros((0, 2), "<u4"), np.array(rounds, np.int64)


def expand(symbols: np.ndarray, rules: np.ndarray, rounds: np.ndarray, first_symbol: int) -> np.ndarray:
    """Undo :func:`compress`, the last round first."""
    for low in (np.cumsum(rounds) - rounds)[::-1]:
        ruled = symbols >= first_symbol + low
        ends = np.cumsum(1 + ruled) - 1
        pair = rules[symbols[ruled].astype(np.int64) - first_symbol]
        symbols = np.repeat(symbols, 1 + ruled)
        symbols[ends[ruled] - 1], symbols[ends[ruled]] = pair[:, 0], pair[:, 1]
    return symbols


def rule_lengths(rules: np.ndarray, rounds: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each rule stands for in the end."""
    lengths = np.ones(first_symbol + len(rules), np.int64)
    for low, n in zip(np.cumsum(rounds) - rounds, rounds, strict=True):
        lengths[first_symbol + low:first_symbol + low + n] = lengths[rules[low:low + n]].sum(axis=1)
    return lengths[first_symbol:]


def read_span(shard: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one stored shard, expanding only the symbols that cover them."""
    symbols = np.frombuffer(shard["symbols"], f"<u{shard['symbol_bytes']}").astype(np.int64)
    rules, first = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), shard["first_symbol"]
    lengths = np.concatenate([np.ones(first, np.int64), np.asarray(shard["rule_lengths"], np.int64)])[symbols]
    ends = np.cumsum(lengths)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[low - 1]) if low else 0
    ids = expand(symbols[low:high], rules, np.asarray(shard["rounds"], np.int64), first)
    return ids[start - before:stop - before].astype("<u4")


def _shard(doc_ids: list[pa.Array], ids: list[bytes], first_symbol: int, part: int, start: int) -> dict:
    symbols, rules, rounds = compress(np.frombuffer(b"".join(ids), "<u4"), first_symbol)
    width = 2 if first_symbol + len(rules) <= 1 << 16 else 4
    return {
        "part": part, "start": start, "doc_ids": pa.concat_arrays(doc_ids),
        "doc_tokens": [len(x) // 4 for x in ids], "first_symbol": first_symbol, "symbol_bytes": width,
        "symbols": symbols.astype(f"<u{width}").tobytes(), "rules": rules.tobytes(), "rounds": rounds.tolist(),
        "rule_lengths": rule_lengths(rules, rounds, first_symbol).tolist(),
    }


def write_token_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Encode every document and write compressed shards below ``path`` in ``doc_id`` order.

    A null text counts as empty and gives the closing id alone; rows without a
    ``doc_id`` come first; rows that repeat one follow each other. An empty
    table gives a table without shards. A document longer than a shard has one
    of its own.
    """
    spark = docs.sparkSession
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(size // PARTITION_BYTES + 1, spark.sparkContext.defaultParallelism)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = encoder(vocabulary), TaskContext.get().partitionId()
        first_symbol = tokenizer.library.get_vocab_size()
        doc_ids, ids, held, start = [], [], 0, 0

        def row() -> pa.RecordBatch:
            shard = _shard(doc_ids, ids, first_symbol, part, start)
            numbers = shard.pop("doc_ids")
            listed = pa.ListArray.from_arrays(pa.array([0, len(numbers)], pa.int32()), numbers)
            types = {"part": pa.int64(), "start": pa.int64(), "doc_tokens": pa.list_(pa.int64()),
                     "first_symbol": pa.int32(), "symbol_bytes": pa.int32(), "symbols": pa.binary(),
                     "rules": pa.binary(), "rounds": pa.list_(pa.int64()), "rule_lengths": pa.list_(pa.int64())}
            return pa.record_batch([listed, *(pa.array([shard[k]], t) for k, t in types.items())],
                                   ["doc_ids", *types])

        for batch in batches:
            for first in range(0, len(batch), 200):
                piece = batch.slice(first, 200)
                new = tokenizer.encode(piece.column(1).to_pylist())
                doc_ids.append(piece.column(0))
                ids += new
                held += sum(map(len, new)) // 4
                if held >= SHARD_TOKENS:
                    yield row()
                    start += held
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield row()
        tokenizer.rest()

    (
        docs.select("doc_id", "text")
        .repartitionByRange(partitions, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, f"doc_ids array<{doc_type}>, part bigint, start bigint, doc_tokens array<bigint>, "
                            "first_symbol int, symbol_bytes int, symbols binary, rules binary, rounds array<bigint>, "
                            "rule_lengths array<bigint>")
        .write.option("compression", "zstd").parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    shards = spark.read.parquet(path)
    doc_type = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in (batch.slice(i, 1) for i in range(len(batch))):
                doc_ids = shard.column(0).flatten()
                row = shard.drop_columns(["doc_ids"]).to_pylist()[0]
                ends = np.cumsum(row["doc_tokens"])
                begins = ends - row["doc_tokens"]
                ids = read_span(row, 0, int(ends[-1])).tobytes()
                yield pa.record_batch(
                    [doc_ids, pa.array([row["part"]] * len(ends)), pa.array(row["start"] + begins),
                     pa.array(row["doc_tokens"], pa.int64()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(begins, ends, strict=True)], pa.binary())],
                    ["doc_id", "part", "start", "n_tokens", "ids"],
                )

    # One row per written partition: how many ids all partitions before it hold.
    totals = shards.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("held"))
    before = totals.select("part", F.coalesce(
        F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    documents = shards.select(
        "doc_ids", "part", "start", "doc_tokens", "first_symbol", "symbol_bytes", "symbols", "rules", "rounds", "rule_lengths",
    ).mapInArrow(decode, f"doc_id {doc_type}, part bigint, start bigint, n_tokens bigint, ids binary")
    return documents.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all stored documents as compressed token files, read them back and give each one's place and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, vocabulary_path())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
