"""Global row numbers without funnelling every row through one task.

``row_number()`` over an unpartitioned window sorts all rows in a single task.
Instead, rows are range-partitioned on the sort key and sorted within each
partition; ``monotonically_increasing_id`` then encodes (partition, position),
the per-partition row counts (one small row per partition) give each
partition's starting offset, and a broadcast join of those offsets turns
positions into global numbers. The ranged table is checkpointed to the shared
folder first, so a recomputation after a lost executor cannot renumber rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_ordinal(df: DataFrame, order_cols: Sequence[str], out_col: str, num_partitions: int | None = None,
                   group_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in ``order_cols`` order.

    ``order_cols`` must order rows totally. With ``group_col``, numbering
    restarts at 0 for each group (groups are few; their start offsets are a
    small broadcast table).
    """
    spark = df.sparkSession
    order = [group_col, *order_cols] if group_col else list(order_cols)
    parts = num_partitions or max(spark.sparkContext.defaultParallelism, 1)
    # Range sampling and the checkpoint both read the input; keep it so it is computed once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = (
            source.repartitionByRange(parts, *order)
            .sortWithinPartitions(*order)
            .withColumn("_mid", F.monotonically_increasing_id())
            .checkpoint()
        )
    finally:
        source.unpersist()
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", _PARTITION_SHIFT)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid"), _PARTITION_SHIFT)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(out_col, F.col("_offset") + F.col("_local"))
    if group_col:
        starts = numbered.groupBy(group_col).agg(F.min(out_col).alias("_start"))
        numbered = numbered.join(F.broadcast(starts), group_col).withColumn(out_col, F.col(out_col) - F.col("_start"))
        numbered = numbered.drop("_start")
    return numbered.drop("_mid", "_pid", "_local", "_offset")
