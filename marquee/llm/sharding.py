"""Deal documents into shards that are even in bytes, words and rows at once.

Copies of one text form a group and stay together. Groups are first gathered
into a bounded number of lots by their hash; a group that is large by itself is
a lot of its own, and one that would overfill a shard is sliced.
The lots, largest first, then go where the dot product of their load and the
shard's remaining capacity is highest.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import scratch_path
from marquee.sources.tables import read_table

SHARDS = 8
LOTS = 4096  # or, where there are many shards, LOTS_PER_SHARD for each
LOTS_PER_SHARD = 64
SLOT_ROWS = 20_000
LOADS = ("size", "words", "rows")
#: A run between blanks; in scripts that put none between words, every character.
_UNSPACED = "".join(rf"\p{{Is{x}}}" for x in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+"


def place_lots(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each lot; ``loads`` holds its share of every total."""
    room = np.full((shards, loads.shape[1]), 1 / shards)
    placed = np.zeros(len(loads), np.int64)
    for i in np.lexsort([np.arange(len(loads)), -loads.max(axis=1)]):
        fits = (room >= loads[i] - 1e-12).all(axis=1)
        fit = room @ loads[i]
        placed[i] = np.argmax(np.where(fits, fit, fit - 2) if fits.any() else fit)
        room[placed[i]] -= loads[i]
    return placed


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every document a ``shard`` and a gapless ``slot`` in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and one more), ``words``,
    ``text_crc32``, ``shard`` and ``slot``, one row per row. Copies of a text
    share a shard unless together they hold more than a shard's capacity. A null
    text has no bytes and counts as empty. Repeated ids are dealt like any other
    rows. An empty table gives no rows.
    """
    spark, lots = docs.sparkSession, max(LOTS, LOTS_PER_SHARD * shards)
    text = F.coalesce("text", F.lit(""))
    path = scratch_path(spark, "loads")
    docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("bigint")).alias("size"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("copies"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    totals = rows.agg(F.sum("size"), F.sum("words"), F.count(F.lit(1))).first()
    total = [max(x or 0, 1) for x in totals]

    groups = rows.groupBy("copies").agg(F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows"))
    share = F.greatest(*(F.col(k) / t for k, t in zip(LOADS, total, strict=True)))
    groups = groups.select("*", share.alias("share"))
    # At most 3 * lots groups can reach this share of one of the three totals.
    large = groups.where(F.col("share") >= 1 / lots).orderBy("copies").toPandas()
    small = (
        groups.where(F.col("share") < 1 / lots).groupBy(F.pmod("copies", F.lit(lots)).alias("lot"))
        .agg(*(F.sum(k).alias(k) for k in LOADS)).orderBy("lot").toPandas()
    )
    slices = np.maximum(1, np.ceil(large["share"].to_numpy(float) * shards * 2)).astype(int)
    slices[slices <= 2] = 1  # at most one capacity: it fits as a whole
    first = lots + np.cumsum(slices) - slices
    numbers = np.concatenate([small["lot"].to_numpy(np.int64), np.arange(lots, lots + slices.sum())])
    loads = np.concatenate([small[list(LOADS)].to_numpy(float), np.repeat(large[list(LOADS)].to_numpy(float) / slices[:, None], slices, axis=0)])
    placed = place_lots(loads / np.array(total, float), shards)

    own = spark.createDataFrame(list(zip(large["copies"].tolist(), first.tolist(), slices.tolist(), strict=True)),
                                "copies bigint, first bigint, slices bigint")
    homes = spark.createDataFrame(list(zip(numbers.tolist(), placed.tolist(), strict=True)), "lot bigint, shard int")
    lot = F.coalesce(F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("slices")), F.pmod("copies", F.lit(lots)))
    dealt = (
        rows.join(F.broadcast(own), "copies", "left").withColumn("lot", lot)
        .join(F.broadcast(homes), "lot").select("doc_id", "size", "words", "text_crc32", "shard")
    )
    return number_slots(dealt, math.ceil(total[2] / shards / SLOT_ROWS))


def number_slots(dealt: DataFrame, bins: int) -> DataFrame:
    """Number the rows of each shard from 0 on, counting through ``bins`` bins of each shard side by side."""
    binned = dealt.withColumn("bin", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(bins)))
    held = binned.groupBy("shard", "bin").agg(F.count(F.lit(1)).alias("held"))
    before = held.select("shard", "bin", F.coalesce(
        F.sum("held").over(Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    order = Window.partitionBy("shard", "bin").orderBy("doc_id", "text_crc32", "size")
    return (
        binned.withColumn("at", F.row_number().over(order) - 1).join(F.broadcast(before), ["shard", "bin"])
        .withColumn("slot", F.col("before") + F.col("at")).drop("bin", "at", "before")
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every stored document; shards hold nearly equal numbers of bytes."""
    return shard(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "words")
