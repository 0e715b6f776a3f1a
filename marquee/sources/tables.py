"""Stored Parquet tables, one folder per table below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write a result table.

    ``overwrite`` replaces earlier results, so a rerun of a batch job leaves
    the same table. With ``partition_by`` and dynamic partition overwrite, only
    the partitions present in ``df`` are replaced, which is how streaming
    micro-batches restate single months.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON-lines documents with a declared schema (no inference pass over the data)."""
    return spark.read.schema(schema).json(path)


def write_documents(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write rows as JSON-lines documents; with ``partition_by``, in one folder per value of these columns."""
    writer = df.write.mode(mode)
    (writer.partitionBy(*partition_by) if partition_by else writer).json(path)
