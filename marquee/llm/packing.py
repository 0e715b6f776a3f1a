"""Pack documents into fixed-length training sequences along a space-filling curve.

Each document's token counts are hashed to a short dense vector whose direction
is a cell of a grid; the Hilbert curve through the grid turns cells into one
sortable key, so that documents with similar wording are neighbours. Documents
are range-partitioned by that key, and each partition lays its documents end to
end and cuts the stream every ``length`` tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tokens import encoder, vocabulary_path
from marquee.session import scratch_path
from marquee.sources.tables import read_table

SEQUENCE_TOKENS = 1024
PARTITION_TOKENS = 8_000_000
DIMENSIONS = 4
BITS = 10  # per dimension
_HASHED = 1 << 16


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of non-negative integer ``cells`` below ``2 ** bits``."""
    x = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in reversed(range(1, bits)):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(1, bits):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for part in x:
            key = key << 1 | ((part ^ turn) >> level & 1)
    return key


def _directions() -> np.ndarray:
    return np.random.default_rng(11).standard_normal((_HASHED, DIMENSIONS)).astype(np.float32)


def _place(ids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    vector = directions[ids & (_HASHED - 1)].sum(axis=0)
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: ``doc_id``, its token ids as 32-bit integers, and its ``place`` on the curve."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, directions = encoder(vocabulary), _directions()
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                ids = tokenizer.encode(part.column(1).to_pylist())
                unit = np.stack([_place(np.frombuffer(x, "<u4"), directions) for x in ids])
                cells = np.minimum((unit + 1) * (1 << BITS - 1), (1 << BITS) - 1).astype(np.int64)
                yield pa.record_batch(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(hilbert_key(cells, BITS))],
                    ["doc_id", "ids", "place"],
                )
        tokenizer.rest()

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_type}, ids binary, place bigint")


def pack(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens.

    Returns one row per piece: ``doc_id``; ``start`` (tokens of its document
    before it); ``length``; ``doc_tokens``; ``sequence_id``; ``offset`` in that
    sequence; ``ids``, little-endian unsigned 32-bit. Every token lies in one
    piece. Only the last sequence of a partition is shorter, and is to be padded
    to the next power of two.

    A null text counts as empty: the closing token alone. Rows that repeat a
    ``doc_id`` or have none are packed like any other. An empty table gives no
    rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    # Encoding is the dear step: its result is kept in the shared folder, which
    # range partitioning samples and which outlives an executor.
    stored = scratch_path(spark, "encoded")
    encoded = encode_documents(docs, vocabulary)
    encoded.select("*", (F.octet_length("ids") / 4).cast("bigint").alias("tokens"), F.xxhash64("ids").alias("tie")).write.option("compression", "zstd").parquet(stored)
    encoded = spark.read.parquet(stored)
    tokens = encoded.agg(F.sum("tokens")).first()[0] or 0
    partitions = max(math.ceil(tokens / PARTITION_TOKENS), spark.sparkContext.defaultParallelism)
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, base = 0, TaskContext.get().partitionId() << 36
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                ids = part.column(1).to_pylist()
                sizes = np.array([len(x) // 4 for x in ids])
                begins = at + np.cumsum(sizes) - sizes
                counts = (begins + sizes - 1) // length - begins // length + 1
                doc = np.repeat(np.arange(len(ids)), counts)
                nth = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                sequence = begins[doc] // length + nth
                low = np.maximum(begins[doc], sequence * length)
                high = np.minimum((begins + sizes)[doc], (sequence + 1) * length)
                start = low - begins[doc]
                cuts = zip(doc.tolist(), (start * 4).tolist(), ((high - begins[doc]) * 4).tolist(), strict=True)
                yield pa.record_batch(
                    [part.column(0).take(pa.array(doc)), pa.array(start), pa.array(high - low),
                     pa.array(sizes[doc]), pa.array(base + sequence), pa.array(low % length),
                     pa.array([ids[i][a:b] for i, a, b in cuts], pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
                at += int(sizes.sum())

    return (
        encoded.repartitionByRange(partitions, "place", "doc_id", "tie")
        .sortWithinPartitions("place", "doc_id", "tie")
        .select("doc_id", "ids")
        .mapInArrow(cut, f"doc_id {doc_type}, start bigint, length bigint, doc_tokens bigint, "
                         "sequence_id bigint, offset bigint, ids binary")
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and the ``ids`` of its pieces in order."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(ordered, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"])).alias("ids")
    )


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every stored document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read_table(spark, root, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
