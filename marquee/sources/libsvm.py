"""LIBSVM text: ``label index:value ...`` with 1-based, ascending indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_libsvm(spark: SparkSession, path: str, num_features: int, view: str = "labelled") -> DataFrame:
    """Read LIBSVM files with a fixed width (files may omit trailing zero features).

    Views: ``vectors`` (features only), ``labelled`` (label, features) and
    ``ids`` (label as a long id, features).
    """
    df = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    if view == "vectors":
        return df.select("features")
    if view == "ids":
        return df.select(F.col("label").cast("long").alias("id"), "features")
    return df.select("label", "features")


def write_libsvm(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``label`` and a sparse ``features`` vector column as LIBSVM text (zeros omitted)."""
    df.select("label", "features").write.mode(mode).format("libsvm").save(path)
