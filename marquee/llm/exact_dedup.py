"""Exact deduplication through a minimal perfect hash over the texts already seen.

Texts are equal when they are identical after lower-casing A-Z. The index holds
one slot per distinct text: its whole SHA-256 digest, the row that stays and the
number of copies. It is split into buckets of bounded size, each with a perfect
hash of a few bits per text, so a look-up reads one slot and compares one digest.
A text whose slot holds another digest is new.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from marquee.llm.texts import as_bytes
from marquee.session import scratch_path
from marquee.sources.tables import read_table

BUCKET_TEXTS = 10_000
SLICE_ROWS = 50_000
NO_ID = -(1 << 63)  # stands for a missing doc_id, which any other id outranks
INDEX = "bucket bigint, levels array<bigint>, bits binary, digests binary, winners binary, copies binary"


@F.arrow_udf(BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text in UTF-8 with A-Z lower-cased; null counts as empty."""
    return pa.array([hashlib.sha256(x.as_buffer().to_pybytes().lower()).digest() for x in as_bytes(texts)], pa.binary())


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def _positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest falls in the bit array of one level; levels use other mixtures of the digest."""
    parts = digests.view("<u8").reshape(len(digests), 4)
    mixed = (parts[:, level % 4] ^ (parts[:, (level + 1) % 4] >> np.uint64(level // 4 + 1))) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
    return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Bits of all levels and the size of each, for distinct digests (rows of 32 bytes).

    A digest alone at its position sets that bit; the others go on to the next level.
    """
    bits, levels = [], []
    while len(digests):
        size = max(8, 2 * len(digests))
        at = _positions(digests, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        bits.append(alone)
        levels.append(size)
        digests = digests[~alone[at]]
    return np.concatenate(bits) if bits else np.zeros(0, bool), levels


def slots_of(digests: np.ndarray, bits: np.ndarray, levels: list[int]) -> np.ndarray:
    """The slot of each digest; one that was not indexed gets any slot, or -1."""
    ranks = np.cumsum(bits) - 1
    slots, open_, first = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, size in enumerate(levels):
        at = first + _positions(digests[open_], level, size)
        slots[open_[bits[at]]] = ranks[at[bits[at]]]
        open_ = open_[~bits[at]]
        first += size
    return slots


def _matrix(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 32)


def _index_bucket(texts: pd.DataFrame) -> pd.DataFrame:
    digests = _matrix(texts["digest"])
    bits, levels = perfect_hash(digests)
    order = np.argsort(slots_of(digests, bits, levels))
    copies = texts["copies"].to_numpy()[order]
    return pd.DataFrame([{
        "bucket": texts["bucket"].iloc[0], "levels": levels, "bits": np.packbits(bits).tobytes(),
        "digests": digests[order].tobytes(), "winners": texts["winner"].to_numpy()[order].astype("<i8").tobytes(),
        "copies": copies.astype("<i8").tobytes(),
    }])


def build_index(digests: DataFrame, buckets: int) -> DataFrame:
    """Index the distinct ``digest`` values of rows (``digest``, ``doc_id``); of equal ones the largest id stays."""
    texts = digests.groupBy("digest").agg(
        F.max(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID))).alias("winner"), F.count(F.lit(1)).alias("copies"))
    return texts.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInPandas(_index_bucket, INDEX)


def _look_up_bucket(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    winner, copies = np.full(len(rows), NO_ID), np.zeros(len(rows), np.int64)
    if len(rows) and len(index):
        slot = index.iloc[0]
        levels = [int(x) for x in slot["levels"]]
        bits = np.unpackbits(np.frombuffer(slot["bits"], np.uint8), count=sum(levels)).astype(bool)
        digests = _matrix(rows["digest"])
        slots = slots_of(digests, bits, levels)
        stored = np.frombuffer(slot["digests"], np.uint8).reshape(-1, 32)
        known = (slots >= 0) & (stored[slots] == digests).all(axis=1)
        winner[known] = np.frombuffer(slot["winners"], "<i8")[slots[known]]
        copies[known] = np.frombuffer(slot["copies"], "<i8")[slots[known]]
    return pd.DataFrame({"id": rows["id"], "digest": rows["digest"], "winner": winner, "copies": copies})


def look_up(digests: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Add to rows (``digest``, ``doc_id``) the indexed ``winner`` and ``copies``; ``copies`` is 0 for a new text.

    A bucket into which many of the rows fall, as of a text copied very often, is
    looked up in several slices, each with its own copy of the bucket.
    """
    held = digests.groupBy(_bucket(buckets).alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"))
    hot = held.where(F.col("n_rows") > SLICE_ROWS).select("bucket", F.ceil(F.col("n_rows") / SLICE_ROWS).alias("slices"))
    rows = digests.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"), "digest",
                          _bucket(buckets).alias("bucket"), F.rand(7).alias("dice"))
    rows = rows.join(hot, "bucket", "left").withColumn("slice", F.floor(F.col("dice") * F.coalesce("slices", F.lit(1))))
    last = F.coalesce("slices", F.lit(1)) - 1
    copied = index.join(hot, "bucket", "left").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), last))).drop("slices")
    return (
        rows.select("bucket", "slice", "id", "digest").groupBy("bucket", "slice")
        .cogroup(copied.groupBy("bucket", "slice"))
        .applyInPandas(_look_up_bucket, "id bigint, digest binary, winner bigint, copies bigint")
    )


def resolve(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Which row of each set of equal texts stays.

    ``history`` holds documents seen before, by default ``docs`` themselves. A
    text that the history holds is a repeat of the row that stays there; texts
    that it does not hold are grouped among themselves. Returns one row per row
    of ``docs``: ``id`` (-2**63 for a missing one), ``digest``, ``winner`` and
    ``copies``. A null text equals an empty one. An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "digests")
    docs.select("doc_id", text_digest("text").alias("digest")).write.parquet(path)
    digests = spark.read.parquet(path)
    seen = digests if history is None else history.select("doc_id", text_digest("text").alias("digest"))
    rows = max(digests.count(), 0 if history is None else history.count())
    buckets = max(math.ceil(rows / BUCKET_TEXTS), 1)
    stored = scratch_path(spark, "digest-index")
    build_index(seen, buckets).write.parquet(stored)
    found = look_up(digests, spark.read.parquet(stored), buckets)
    if history is None:
        return found
    new = found.where("copies = 0").drop("winner", "copies")
    groups = new.groupBy("digest").agg(F.max("id").alias("winner"), F.count(F.lit(1)).alias("copies"))
    return found.where("copies > 0").unionByName(new.join(groups, "digest"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` without exact repeats: of equal texts one row with the largest ``doc_id`` stays, with all its columns."""
    winners = resolve(docs).where("id = winner").select("id", "digest").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"),
                       text_digest("text").alias("digest"))
    kept = rows.join(winners, ["id", "digest"], "left_semi")
    return kept.dropDuplicates(["id", "digest"]).select("row.*")


def deduplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every stored document, the equal document that stays, and how many equal ones there are."""
    found = resolve(read_table(spark, root, "documents"))
    missing = F.lit(NO_ID)
    return found.select(
        F.nullif("id", missing).alias("doc_id"), F.nullif("winner", missing).alias("keep_id"),
        F.col("copies").alias("group_size"), (F.col("id") == F.col("winner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
