"""Feed reconciliation jobs against their reference SQL."""

from __future__ import annotations

import pytest

from marquee.plans import feeds, feeds_sql
from tests.compare import assert_same_rows, duck

NAMES = ["conform_sales", "cumulative_to_daily", "title_keys", "unmatched_titles", "match_summary", "market_counts",
         "feed_reconciliation", "reconciled_market_month"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    assert_same_rows(getattr(feeds, name)(spark, root), duck(root), getattr(feeds_sql, name.upper()))


def test_daily_amounts_sum_to_last_cumulative(spark, medium_root):
    from pyspark.sql import functions as F

    from marquee.sources.tables import read_table

    days = read_table(spark, medium_root, "online_day").select("snap_id", "time")
    daily = feeds.cumulative_to_daily(spark, medium_root).join(days, "snap_id")
    last = F.max_by("cumulative_box", F.struct("time", "snap_id", "pos"))
    sums = daily.groupBy("movie_name").agg(F.sum("online_box").alias("s"), last.alias("last"))
    assert sums.where(F.col("s") != F.col("last")).count() == 0


def test_differencing_across_blocks_matches_one_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from marquee.operators.reconcile import cumulative_to_daily

    # Made-up observations spanning several months, with a drop, a repeat and a null value.
    rows = [("A", "20190130", 1, 0, 10), ("A", "20190131", 2, 0, 25), ("A", "20190201", 3, 0, 20),
            ("A", "20190201", 3, 1, 20), ("A", "20190305", 4, 0, None), ("A", "20190401", 5, 0, 40),
            ("B", "20190201", 3, 2, 7)]
    obs = spark.createDataFrame(rows, "movie_name string, snap_day string, snap_id long, pos int, cumulative_box long")
    got = cumulative_to_daily(obs).select("snap_id", "pos", "online_box")
    w = Window.partitionBy("movie_name").orderBy("snap_day", "snap_id", "pos")
    want = obs.select("snap_id", "pos", (F.col("cumulative_box") - F.lag("cumulative_box", 1, 0).over(w)).alias("d"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
