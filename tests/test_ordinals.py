"""Global row numbers by range partitioning equal a single ordered row_number."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.ordinals import global_ordinal


def test_matches_row_number(spark):
    rng = random.Random(7)
    keys = rng.sample(range(100_000), 2_000)
    df = spark.createDataFrame([(k, "train" if k % 3 else "test") for k in keys], "k long, split string")
    got = global_ordinal(df, ["k"], "n", num_partitions=5)
    want = df.withColumn("m", F.row_number().over(Window.orderBy("k")) - 1)
    assert got.join(want, ["k", "split"]).where(F.col("n") != F.col("m")).count() == 0
    assert got.count() == 2_000


def test_restarts_per_group(spark):
    df = spark.createDataFrame([(k, "a" if k < 40 else "b") for k in range(100)], "k long, g string")
    got = global_ordinal(df.repartition(9), ["k"], "n", num_partitions=4, group_col="g")
    rows = {r["k"]: r["n"] for r in got.collect()}
    assert rows[0] == 0 and rows[39] == 39 and rows[40] == 0 and rows[99] == 59
