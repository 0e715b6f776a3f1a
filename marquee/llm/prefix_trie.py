"""The trie of conversation prefixes: which conversations begin alike, and what sharing their beginnings saves.

Conversations are sorted by the digests of their turns, so all that share a prefix
lie next to each other. For each row, LCP is the number of turns it shares with the
row before. A sparse table over the LCPs gives the least of any range at once, and
every prefix finds the first and last row that have it by two binary searches,
independently of all others.

The sorted rows are spread over range partitions. A prefix that reaches across
their borders is counted in each of them, and the few rows of such prefixes are
added up at the end.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marquee.session import scratch_path, shared_dir

PARTITION_TURNS = 500_000  # about 30 MB while a partition is worked on
BROADCAST_PREFIXES = 500_000  # rows of about 30 bytes
SLICE = 50_000  # nodes returned at a time
DIGEST_BYTES = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()


class LeastOf:
    """The least value of any range of an array, from a table of the least values of all power-of-two ranges."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while len(self.rows[-1]) > 1 << len(self.rows) - 1:
            last, step = self.rows[-1], 1 << len(self.rows) - 1
            self.rows.append(np.minimum(last[:-step], last[step:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.rows[0].dtype)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.rows[k][first[own]], self.rows[k][last[own] - (1 << int(k)) + 1])
        return found

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many values in a row, from ``start`` on and in the direction of ``step``, are at least ``least``."""
        size, at = len(self.rows[0]), start.copy()
        for k in reversed(range(len(self.rows))):
            first = at if step > 0 else at - (1 << k) + 1
            fits = np.flatnonzero((first >= 0) & (first + (1 << k) <= size))
            fits = fits[self.rows[k][first[fits]] >= least[fits]]
            at[fits] += step << k
        return np.abs(at - start)


def _digests(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The turn digests of all keys as rows of two integers, and how many each key has."""
    data = b"".join(x.as_buffer() if x.is_valid else b"" for x in keys)
    sizes = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in keys], np.int64)
    return np.frombuffer(data, "u8").reshape(-1, 2), sizes // DIGEST_BYTES


def shared_turns(digests: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """With how many equal turns each conversation and the one before it begin; 0 for the first."""
    begins = np.cumsum(sizes) - sizes
    both = np.concatenate([[0], np.minimum(sizes[1:], sizes[:-1])]) if len(sizes) else sizes
    ends = np.cumsum(both)
    nth = np.arange(both.sum()) - np.repeat(ends - both, both)
    own, previous = np.repeat(begins, both) + nth, np.repeat(np.append(0, begins[:-1]), both) + nth
    unlike = np.append(np.flatnonzero((digests[own] != digests[previous]).any(axis=1)), len(own))
    return np.minimum(unlike[np.searchsorted(unlike, ends - both)], ends) - (ends - both)


class SortedPart:
    """The prefixes of consecutive sorted conversations.

    ``before`` and ``after`` are how many turns the first row shares with the row
    before this part, and the last row with the row after it; -1 if there is none.
    """

    def __init__(self, keys: pa.Array, chars: list[list[int]], order: np.ndarray, before: int, after: int):
        digests, sizes = _digests(keys)
        n = len(sizes)
        lcp = shared_turns(digests, sizes)
        lcp[0] = -1
        within = LeastOf(lcp)
        # Every prefix is looked up from the first row here that has it.
        fresh = sizes - lcp
        base = np.cumsum(fresh) - fresh
        row = np.repeat(np.arange(n), fresh)
        self.depth = np.arange(len(row)) - base[row] + lcp[row] + 1
        self.first, self.last = self._extent(within, row, self.depth)
        parent_first = self._extent(within, row, np.maximum(self.depth - 1, 0))[0]
        self.parent = np.where(self.depth > 0, base[parent_first] + self.depth - 2 - lcp[parent_first], -1)

        self.continues = (self.first == 0) & (self.depth <= before)
        self.goes_on = (self.last == n - 1) & (self.depth <= after)
        self.n_convs = self.last - self.first + 1
        self.least = LeastOf(order).between(self.first, self.last)
        begun = (self.parent >= 0) & ~self.continues
        self.n_children = np.bincount(self.parent[begun], minlength=len(row))
        # A conversation ends in a childless node if the next one neither equals nor extends it.
        ends_leaf = np.append(lcp[1:], after) < sizes
        self.n_leaves = self._sum(ends_leaf.astype(np.int64), self.first, self.last)
        # Each row repeats the texts that it shares with the row before.
        lengths = np.cumsum([0, *(x for c in chars for x in c)])
        begins = np.cumsum(sizes) - sizes
        shared = np.append(before, lcp[1:])
        repeated = lengths[begins + np.maximum(shared, 0)] - lengths[begins]
        above = lengths[begins[self.first] + np.maximum(self.depth - 1, 0)] - lengths[begins[self.first]]
        rows = self.n_convs - ~self.continues
        self.saved = self._sum(repeated, self.first + ~self.continues, self.last) - rows * above
        # Conversations that end here come first among those with the prefix.
        same = np.append(lcp[1:] == np.maximum(sizes[1:], sizes[:-1]), False)
        run_end = np.flatnonzero(~same)[np.searchsorted(np.flatnonzero(~same), np.arange(n))]
        self.n_ends = np.where(sizes[self.first] == self.depth, run_end[self.first] - self.first + 1, 0)

    @staticmethod
    def _extent(lcp: LeastOf, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last row that share their first ``depth`` turns with ``row``."""
        return row - lcp.reach(row, depth, -1), row + lcp.reach(row + 1, depth, 1)

    @staticmethod
    def _sum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[last + 1] - sums[first]


def _home(shared: list[int], throughout: list[int], at: int, depth: int) -> int:
    """The part where a prefix begins that part ``at`` has from the start."""
    at -= 1
    while min(shared[at], throughout[at]) >= depth:
        at -= 1
    return at


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per prefix of all its ids, from rows (home, depth, ends) in order; only one row is held at a time."""
    last, digest = None, None
    row = lambda: pa.record_batch([pa.array([x]) for x in (*last, digest.hexdigest())], ["home", "depth", "ends_sha256"])
    for batch in batches:
        for home, depth, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (home, depth) == last:
                digest.update(b",")
            else:
                if last:
                    yield row()
                last, digest = (home, depth), hashlib.sha256()
            digest.update(ends.encode())
    if last:
        yield row()


def sorted_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``key`` (the digests of its turns) and ``chars`` (of each text), sorted by key in range partitions."""
    spark = conversations.sparkSession
    role, text = (lambda x: F.coalesce(x["role"], F.lit(""))), (lambda x: F.coalesce(x["text"], F.lit("")))
    digest = lambda x: F.md5(F.concat(F.length(role(x)).cast("string"), F.lit(" "), role(x), text(x)))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    path = scratch_path(spark, "conversation-keys")
    conversations.select(
        "conv_id", F.unhex(F.array_join(F.transform(turns, digest), "")).alias("key"),
        F.transform(turns, lambda x: F.length(text(x))).alias("chars")).write.parquet(path)
    keyed = spark.read.parquet(path)
    n = keyed.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    parts = max(math.ceil(n / PARTITION_TURNS), spark.sparkContext.defaultParallelism)
    shared_dir(spark)  # names the folder for checkpoints
    return keyed.repartitionByRange(parts, "key", "conv_id").sortWithinPartitions("key", "conv_id").checkpoint()


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, from rows (``conv_id``, ``turns``: array of (``role``, ``text``)).

    ``conv_id``: the smallest that begins so; ``depth``: turns of the prefix, from 0
    for the root that all share; ``parent_conv_id``: ``conv_id`` of the prefix
    without its last turn; ``n_convs``; ``n_children``; ``n_leaves``: childless
    prefixes below, or itself; ``saved_tokens``: characters that need not be
    repeated if all prefixes from here on are stored once; ``ends_sha256``: digest
    of the comma-joined ids of the conversations that consist of the prefix alone.

    Null roles, texts and lists of turns are empty. Each row counts as a
    conversation, also if its ``conv_id`` is null or repeated; null ids are never the
    smallest and are written as nothing. No rows give no root. Other columns are
    ignored. The digests of a single conversation have to fit in a task, its texts
    don't need to.
    """
    spark = conversations.sparkSession
    rows = sorted_conversations(conversations)
    id_type = rows.schema["conv_id"].dataType.simpleString()

    # What each part shares with the one before, and all its rows with each other: two numbers per part.
    borders = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.min("key").alias("first"), F.max("key").alias("last"))

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = pa.concat_arrays([pa.array([x, y], left.type) for x, y in zip(left, right, strict=True)] or [left[:0]])
        return pa.array(shared_turns(*_digests(pairs))[1::2], pa.int64())

    before = F.lag("last").over(Window.orderBy("part"))
    alike = F.arrow_udf(compare, LongType())
    borders = borders.select("part", "first", "last", before.alias("before")).select(
        "part", F.when(F.col("before").isNotNull(), alike("before", "first")).otherwise(-1).alias("shared"), alike("first", "last").alias("throughout"))
    found = sorted(tuple(r) for r in borders.collect())
    parts, shared, throughout = ([r[i] for r in found] for i in range(3))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table:
            return
        at = bisect_left(parts, TaskContext.get().partitionId())
        ids = table["conv_id"].combine_chunks()
        by_id = pa.compute.sort_indices(ids).to_numpy()
        order = np.empty(len(ids), np.int64)
        order[by_id] = np.arange(len(ids))
        part = SortedPart(table["key"].combine_chunks(), table["chars"].to_pylist(), order, shared[at], (shared + [-1])[at + 1])
        names = ["" if x is None else str(x) for x in ids.to_pylist()]
        home = np.full(len(part.depth), parts[at])
        for i in np.flatnonzero(part.continues):
            home[i] = parts[_home(shared, throughout, at, int(part.depth[i]))]
        open_ = part.continues | part.goes_on
        least = ids.take(pa.array(by_id[part.least]))
        for low in range(0, len(home), SLICE):
            own = np.arange(low, min(low + SLICE, len(home)))
            up = part.parent[own]
            # A parent that reaches into other parts has a smallest id that is not known here.
            known = (up >= 0) & ~open_[up]
            ends = [",".join(names[a:a + n]) if n else None for a, n in zip(part.first[own].tolist(), part.n_ends[own].tolist(), strict=True)]
            digests = [None if o else hashlib.sha256(e.encode()).hexdigest() if e is not None else NO_ENDS
                       for e, o in zip(ends, open_[own].tolist(), strict=True)]
            yield pa.record_batch({
                "home": pa.array(home[own], pa.int64()), "depth": pa.array(part.depth[own], pa.int64()), "part": pa.array([parts[at]] * len(own), pa.int64()),
                "open": pa.array(open_[own]), "conv_id": least.take(pa.array(own)),
                "parent_home": pa.array(home[up], pa.int64(), mask=known | (up < 0)),
                "parent_conv_id": least.take(pa.array(up, mask=~known)),
                "n_convs": pa.array(part.n_convs[own], pa.int64()), "n_children": pa.array(part.n_children[own], pa.int64()),
                "n_leaves": pa.array(part.n_leaves[own], pa.int64()), "saved_tokens": pa.array(part.saved[own], pa.int64()),
                "ends": pa.array([e if o else None for e, o in zip(ends, open_[own].tolist(), strict=True)], pa.string()),
                "ends_sha256": pa.array(digests, pa.string()),
            })

    path = scratch_path(spark, "prefixes")
    rows.mapInArrow(nodes, f"home bigint, depth bigint, part bigint, open boolean, conv_id {id_type}, parent_home bigint, parent_conv_id {id_type}, "
                           "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, ends_sha256 string").write.parquet(path)
    local = spark.read.parquet(path)

    across = local.where("open")
    ends = across.where("ends is not null").repartition("home", "depth").sortWithinPartitions("home", "depth", "part").select("home", "depth", "ends")
    ends = ends.mapInArrow(_hash_ends, "home bigint, depth bigint, ends_sha256 string")
    path = scratch_path(spark, "prefixes-across-parts")
    across.groupBy("home", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_home").alias("parent_home"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    ).join(ends, ["home", "depth"], "left").fillna(NO_ENDS, ["ends_sha256"]).write.parquet(path)
    across = spark.read.parquet(path)

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = across.select(F.col("home").alias("parent_home"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    if across.count() <= BROADCAST_PREFIXES:
        parents = F.broadcast(parents)
    same = [c for c in result if c != "parent_conv_id"]
    waiting = local.where("not open and parent_home is not null").select("parent_home", *same).union(across.select("parent_home", *same))
    return local.where("not open and parent_home is null").select(result).union(waiting.join(parents, ["parent_home", "depth"], "left").select(result))
