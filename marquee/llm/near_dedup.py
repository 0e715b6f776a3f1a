"""Near-duplicate classes by banded DartMinHash signatures and an exact check.

A document is the set of its runs of five words. Every element is a cell of unit
width; an element that counts more than once takes several cells. Darts are
thrown at fixed random times into each cell, the same for all documents, and
each dart belongs to one coordinate of the signature. The earliest dart per
coordinate is kept, and two documents agree there with the probability of their
(weighted) Jaccard similarity. Only about ``size * ln(size)`` darts are looked
at, however long the document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from marquee.llm.texts import blocks, mix, shingle_hashes
from marquee.session import scratch_path
from marquee.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_SIZE = 5  # a pair of similarity 0.8 misses all bands with probability 7e-5
BROADCAST_TEXTS = 1_000_000  # 8-byte keys
BLOCK_TEXTS = 1000  # compared with as many others in one group
BLOCK_BYTES = 32_000_000  # of their cells
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Poisson(1) counts by the first 16 bits of a hash.
_DARTS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def weighted_cells(elements: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Give the n-th occurrence of an element in a document a cell of its own, so that counts become weights."""
    order = np.lexsort([elements, doc])
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(elements[order]) != 0) | (np.diff(doc[order]) != 0)
    at = np.arange(len(order))
    nth = np.empty(len(order), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return np.where(nth > 0, mix(elements + nth * _GOLDEN), elements)


def dart_signatures(cells: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The time of the earliest dart per coordinate, one row per document.

    ``cells`` are the documents' cells one after the other, ``counts`` how many
    each has. Documents without cells get infinite times.
    """
    times = np.full((len(counts), size), np.inf)
    reach = size * (math.log(size) + 2) / np.maximum(counts, 1)  # expected darts per cell
    open_ = counts > 0
    while open_.any():
        doc = np.repeat(np.arange(len(counts)), counts)
        thrown = open_[doc]
        own, doc = cells[thrown], doc[thrown]
        # Time is cut into units; each unit of a cell holds one dart on average.
        units = np.ceil(reach[doc]).astype(np.int64)
        unit = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
        own, doc = np.repeat(own, units), np.repeat(doc, units)
        own = mix(own + (unit.astype(np.uint64) + np.uint64(1)) * _GOLDEN)
        darts = _DARTS[own >> np.uint64(48)]
        nth = np.arange(darts.sum(dtype=np.int64)) - np.repeat(np.cumsum(darts, dtype=np.int64) - darts, darts)
        dart = mix(np.repeat(own, darts) ^ (nth.astype(np.uint64) + np.uint64(1)))
        doc = np.repeat(doc, darts)
        time = np.repeat(unit, darts) + (dart >> np.uint64(11)).astype(np.float64) * 2.0**-53
        early = time < reach[doc]
        place = doc[early] * size + ((dart[early] & np.uint64(0x7FF)) * np.uint64(size) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(times.reshape(-1), place, time[early])
        open_ &= np.isinf(times).any(axis=1)
        reach = reach * 2
    return times


def band_keys(texts: pa.Array, weighted: bool = False) -> pa.Array:
    """The keys under which each text meets its near duplicates; none for a text without words."""
    parts, counts_of = [], []
    for data, offsets in blocks(texts):
        cells, counts = shingle_hashes(data, offsets, SHINGLE_WORDS)
        if weighted:
            cells = weighted_cells(cells, np.repeat(np.arange(len(counts)), counts))
        times = dart_signatures(cells, counts, BANDS * BAND_SIZE)[counts > 0].view(np.uint64).reshape(-1, BANDS, BAND_SIZE)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _GOLDEN, times.shape[:2])
        for j in range(BAND_SIZE):
            keys = mix(keys ^ times[:, :, j])
        parts.append(keys.reshape(-1).view(np.int64))
        counts_of.append(np.where(counts > 0, BANDS, 0))
    ends = np.cumsum(np.concatenate([[0], *counts_of])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts) if parts else [], pa.int64()))


def cell_sets(texts: pa.Array, weighted: bool = False) -> pa.Array:
    """The distinct cells of each text, sorted, as 64-bit integers."""
    found = []
    for data, offsets in blocks(texts):
        cells, counts = shingle_hashes(data, offsets, SHINGLE_WORDS)
        if weighted:
            cells = weighted_cells(cells, np.repeat(np.arange(len(counts)), counts))
        found += [np.unique(x).tobytes() for x in np.split(cells, np.cumsum(counts)[:-1])]
    return pa.array(found, pa.binary())


def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Exact similarity of pairs of cell sets."""
    values = []
    for a, b in zip(left, right, strict=True):
        a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        both = np.sort(np.concatenate([a, b]), kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        values.append(shared / max(len(both) - shared, 1))
    return pa.array(values, pa.float64())


def text_key() -> Column:
    """The number that stands for a text; null and empty are the same text."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def connected(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) of every ``node``'s component, for nodes that differ from it.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest of them, which shrinks components to stars in a few rounds.
    """
    spark = links.sparkSession
    edges, before = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")), None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        path = scratch_path(spark, "components")
        small.union(least.select("node", "low")).distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return edges
        before = state


def linked_classes(rows: pa.Table, similarity: float) -> pa.Table:
    """Links between the classes of texts that are similar enough, from rows (``own``, ``root``, ``cells``).

    Texts marked ``own`` are compared with the others. A link is left out if
    the ones before it already join the two classes.
    """
    own, roots = rows["own"].to_numpy(), rows["root"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["cells"]]
    mine, others = np.flatnonzero(own), np.flatnonzero(~own)
    sizes = np.array([len(sets[i]) for i in others])
    cells, holder = np.concatenate([sets[i] for i in others] or [np.zeros(0, np.uint64)]), np.repeat(np.arange(len(others)), sizes)
    order = np.argsort(cells, kind="stable")
    cells, holder = cells[order], holder[order]
    joined, links = np.unique(roots, return_inverse=True)[1], []
    for i in mine:
        if (joined[others] == joined[i]).all():
            continue
        first = np.searchsorted(cells, sets[i])
        found = np.searchsorted(cells, sets[i], "right") - first
        at = np.repeat(first - np.cumsum(found) + found, found) + np.arange(found.sum())
        shared = np.bincount(holder[at], minlength=len(others))
        for j in others[shared / np.maximum(len(sets[i]) + sizes - shared, 1) >= similarity]:
            if joined[j] != joined[i]:
                links.append((roots[i], roots[j]))
                joined[joined == joined[j]] = joined[i]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def remaining_links(members: DataFrame, cells: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) between classes whose texts share a band, after all their pairs are compared.

    In each band, the texts outside its largest class are compared with all that
    are not in their own class. Both sides are cut into blocks of bounded size,
    and each pair of blocks is a group of its own.
    """
    held = members.join(roots.withColumnRenamed("node", "key"), "key", "left").join(cells.select("key", "size"), "key").select(
        "key", "band", "size", F.coalesce("root", "key").alias("root"))
    classes = held.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    bands = classes.groupBy("band").agg(F.max(F.struct("n", "size", "root")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    parts = lambda n, size: F.ceil(F.greatest(n / BLOCK_TEXTS, size / BLOCK_BYTES))
    # Of up to three texts in a band, the two drawn ones have met all others.
    bands = bands.where("n > 3 and n > main.n").select(
        "band", F.col("main.root").alias("main"), parts(F.col("n"), F.col("size")).alias("n_others"),
        parts(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("n_own"))
    open_ = held.join(bands, "band")
    one = lambda n: F.pmod(F.xxhash64("key", "band"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    rows = open_.where("root != main").select("key", "root", "band", one("n_own").alias("x"), every("n_others").alias("y"), F.lit(True).alias("own")).union(
        open_.select("key", "root", "band", every("n_own").alias("x"), one("n_others").alias("y"), F.lit(False).alias("own")))
    groups = rows.join(cells.select("key", "cells"), "key").groupBy("band", "x", "y")
    return groups.applyInArrow(lambda table: linked_classes(table, similarity), "a bigint, b bigint").distinct()


def near_duplicate_roots(docs: DataFrame, similarity: float = SIMILARITY, weighted: bool = False) -> DataFrame:
    """The smallest text key (``root``) of the class of every text (``node``) that differs from it.

    Texts that share a band are first compared with two of them, which are drawn
    anew for every band; that joins most groups with few comparisons. Where a
    band still holds several classes, all pairs between them are compared.
    """
    spark = docs.sparkSession
    keys = F.arrow_udf(lambda texts: band_keys(texts, weighted), ArrayType(LongType()))
    path = scratch_path(spark, "bands")
    texts = docs.select(text_key().alias("key"), keys("text").alias("bands"))
    texts.groupBy("key").agg(F.first("bands").alias("bands")).write.parquet(path)
    members = spark.read.parquet(path).select("key", F.explode("bands").alias("band"))
    drawn = F.col("key").bitwiseXOR(F.col("band"))
    chosen = members.groupBy("band").agg(F.min(drawn).alias("low"), F.max(drawn).alias("high")).where("low < high")
    path = scratch_path(spark, "shared-bands")
    members.join(chosen, "band").write.parquet(path)
    members = spark.read.parquet(path)
    partner = F.explode(F.array(F.col("low").bitwiseXOR(F.col("band")), F.col("high").bitwiseXOR(F.col("band"))))
    pairs = members.select("key", partner.alias("other")).where("key != other")
    path = scratch_path(spark, "pairs")
    pairs.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct().write.parquet(path)
    pairs = spark.read.parquet(path)

    path = scratch_path(spark, "paired-texts")
    pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().write.parquet(path)
    paired = spark.read.parquet(path)
    if paired.count() <= BROADCAST_TEXTS:
        paired = F.broadcast(paired)
    cells = F.arrow_udf(lambda texts: cell_sets(texts, weighted), BinaryType())
    path = scratch_path(spark, "cells")
    docs.select(text_key().alias("key"), "text").join(paired, "key", "left_semi").dropDuplicates(["key"]).select(
        "key", cells("text").alias("cells")).select("*", F.octet_length("cells").alias("size")).write.parquet(path)
    cells = spark.read.parquet(path)
    compared = (
        pairs.join(cells.select(F.col("key").alias("a"), F.col("cells").alias("cells_a")), "a")
        .join(cells.select(F.col("key").alias("b"), F.col("cells").alias("cells_b")), "b")
    )
    path = scratch_path(spark, "links")
    compared.where(F.arrow_udf(jaccard, DoubleType())("cells_a", "cells_b") >= similarity).select("a", "b").write.parquet(path)
    roots = connected(spark.read.parquet(path))

    path = scratch_path(spark, "remaining-links")
    remaining_links(members.select("key", "band"), cells, roots, similarity).write.parquet(path)
    links = spark.read.parquet(path)
    return roots if links.isEmpty() else connected(links.union(roots.select("node", "root")))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, weighted: bool = False) -> DataFrame:
    """The class of every row of ``docs``: equal texts and texts linked by near duplicates.

    Returns ``doc_id``, ``key`` (of its text) and ``root`` (the same for a whole
    class). Null texts are empty ones, which form one class; texts without words
    are only like their exact copies. An empty table gives no rows. With
    ``weighted``, repeated runs of words count as often as they occur.
    """
    roots = near_duplicate_roots(docs, similarity, weighted).withColumnRenamed("node", "key")
    return docs.select("doc_id", text_key().alias("key")).join(roots, "key", "left").select(
        "doc_id", "key", F.coalesce("root", "key").alias("root"))


def keep_one(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class, the one with the smallest ``doc_id``, with all its columns."""
    first = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    classes = near_duplicate_classes(docs, similarity)
    kept = classes.groupBy("root").agg(F.min_by(F.struct("key", first.alias("id")), F.struct("doc_id", "key")).alias("kept")).select("kept.*")
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("key"), first.alias("id"))
    return rows.join(kept, ["key", "id"], "left_semi").dropDuplicates(["key", "id"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of every stored document: its smallest ``doc_id`` as ``class_id``, and how many documents it has."""
    classes = near_duplicate_classes(read_table(spark, root, "documents"))
    path = scratch_path(spark, "classes")
    classes.write.parquet(path)
    classes = spark.read.parquet(path)
    sizes = classes.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return classes.join(sizes, "root").select("doc_id", "class_id", "class_size")
