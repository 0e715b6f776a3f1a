"""Laws the monthly tables must satisfy, and amount parsing against exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import parse_amount
from marquee.operators import cumulative, rollups
from marquee.sources.tables import read_table
from tests.compare import rows_of_spark


def film_months(spark, root):
    return rollups.film_month(rollups.valid_sales(read_table(spark, root, "film_daily")))


def test_origin_shares_sum_to_one(spark, medium_root):
    sums = rollups.origin_share(film_months(spark, medium_root)).groupBy("month").agg(F.sum("box_percent").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_top_three_and_rest_make_the_month(spark, medium_root):
    fm = film_months(spark, medium_root)
    top = rollups.top_three_concentration(fm).join(rollups.market_month(fm), "month")
    assert top.where(F.col("top_three_sum") + F.col("other_sum") != F.col("total_month_box")).count() == 0
    assert top.where((F.col("top1") < F.col("top2")) | (F.col("top2") < F.col("top3")) | (F.col("top3") < 0)).count() == 0


def test_last_cumulative_row_is_the_film_total(spark, medium_root):
    fm = film_months(spark, medium_root)
    last = cumulative.film_cumulative(fm).groupBy("movie_name").agg(
        F.max_by("total_box", "month").alias("last"))
    totals = fm.groupBy("movie_name").agg(F.sum("total_box").alias("total"))
    assert last.join(totals, "movie_name").where(F.col("last") != F.col("total")).count() == 0


def test_validity_filter_is_idempotent(spark, medium_root):
    once = rollups.valid_sales(read_table(spark, medium_root, "film_daily"))
    assert once.count() == rollups.valid_sales(once).count()


def test_repartitioning_changes_nothing(spark, medium_root):
    daily = read_table(spark, medium_root, "film_daily")
    a = rollups.film_month(rollups.valid_sales(daily))
    b = rollups.film_month(rollups.valid_sales(daily.repartition(13, "seq")))
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


UNITS = {"": 1, "千": 1000, "万": 10000, "亿": 100000000}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 99), st.sampled_from(sorted(UNITS))),
                min_size=1, max_size=20))
def test_amounts_match_exact_decimals(spark, cases):
    texts = [f"{whole}.{frac:02d}{unit}" for whole, frac, unit in cases]
    got = [r["a"] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_amount(F.col("t")).alias("a")).collect()]
    want = [int(Decimal(f"{whole}.{frac:02d}") * UNITS[unit]) for whole, frac, unit in cases]
    assert got == want
