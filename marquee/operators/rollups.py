"""Monthly rollups of daily film and province revenue.

Every film table starts from ``film_month``: valid daily rows summed per film
and month, carrying the attributes of the film's first row of the month. The
genre, origin and top-three tables aggregate that much smaller table instead
of the daily facts, so the daily facts are shuffled once, after a map-side
partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import empty_array, month_of

FILM_MONTH_COLUMNS = ["movie_name", "month", "total_box", "online_box", "location", "actors", "type", "director"]


def valid_sales(film_daily: DataFrame) -> DataFrame:
    """Rows fit for revenue rollups: both amounts present and ``0 <= online <= total``."""
    total, online = F.col("total_box"), F.col("online_box")
    return film_daily.where(total.isNotNull() & online.isNotNull() & (online >= 0) & (online <= total))


def film_month(valid: DataFrame, order_cols: tuple[str, ...] = ("time", "seq")) -> DataFrame:
    """Sum both amounts per (film, month); carry the attributes of the first row.

    "First" is the smallest ``order_cols`` (day, then arrival order). Null lists
    become ``[]`` and a null director ``''``; a null origin stays null.
    """
    attrs = F.struct(
        F.col("location").alias("location"),
        F.coalesce("actors", empty_array()).alias("actors"),
        F.coalesce("type", empty_array()).alias("type"),
        F.coalesce("director", F.lit("")).alias("director"),
    )
    order = F.struct(*[F.col(c) for c in order_cols])
    return (
        valid.withColumn("month", month_of("time"))
        .groupBy("movie_name", "month")
        .agg(
            F.sum("total_box").alias("total_box"),
            F.sum("online_box").alias("online_box"),
            F.min_by(attrs, order).alias("attrs"),
        )
        .select("movie_name", "month", "total_box", "online_box", "attrs.*")
    )


def market_month(film_months: DataFrame) -> DataFrame:
    """Total and online revenue of the whole market per month, in month order."""
    return (
        film_months.groupBy("month")
        .agg(F.sum("total_box").alias("total_month_box"), F.sum("online_box").alias("online_month_box"))
        .orderBy("month")
    )


def explode_credits(df: DataFrame, list_col: str, as_col: str) -> DataFrame:
    """One row per list element, each with the row's full amounts; repeats count again."""
    return df.withColumn(as_col, F.explode(list_col))


def genre_month(film_months: DataFrame) -> DataFrame:
    """Revenue per genre and month; each film credits its full revenue to every genre it lists."""
    return (
        explode_credits(film_months, "type", "genre")
        .groupBy(F.col("genre").alias("type"), "month")
        .agg(F.sum("total_box").alias("total_month_box"), F.sum("online_box").alias("online_month_box"))
    )


def origin_share(film_months: DataFrame) -> DataFrame:
    """Each origin's fraction of the month's total and online revenue.

    ``''`` is an origin of its own and null forms its own group. The month
    total is a window over the already grouped (origin, month) rows, which
    hold one row per origin, so no second pass over film-months is needed.
    """
    per_origin = film_months.groupBy("location", "month").agg(
        F.sum("total_box").alias("box"), F.sum("online_box").alias("online")
    )
    month = Window.partitionBy("month")
    return per_origin.select(
        "location",
        "month",
        F.try_divide(F.col("box").cast("double"), F.sum("box").over(month)).alias("box_percent"),
        F.try_divide(F.col("online").cast("double"), F.sum("online").over(month)).alias("online_percent"),
    )


def top_three_concentration(film_months: DataFrame) -> DataFrame:
    """The three biggest film totals per month, their sum and the rest.

    The rank filter lets Spark insert a partial top-k (``WindowGroupLimit``)
    before the shuffle, so only three rows per month and map partition move.
    """
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("total_box")))
    top = (
        film_months.select("month", "total_box", rank.alias("rn"))
        .where(F.col("rn") <= 3)
        .groupBy("month")
        .agg(*[F.sum(F.when(F.col("rn") == i, F.col("total_box")).otherwise(0)).alias(f"top{i}") for i in (1, 2, 3)])
    )
    totals = film_months.groupBy("month").agg(F.sum("total_box").alias("month_total"))
    top3 = F.col("top1") + F.col("top2") + F.col("top3")
    return totals.join(top, "month").select(
        "month", "top1", "top2", "top3", top3.alias("top_three_sum"), (F.col("month_total") - top3).alias("other_sum")
    )


def province_month(area_daily: DataFrame, order_cols: tuple[str, ...] = ("time", "seq")) -> DataFrame:
    """Revenue per province name and month; every row counts, a null box as 0.

    The province id is carried from the group's first row (0 when null).
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    return (
        area_daily.withColumn("month", month_of("time"))
        .groupBy("province", "month")
        .agg(
            F.min_by("province_id", order).alias("province_id"),
            F.sum(F.coalesce("box", F.lit(0).cast("bigint"))).alias("total_month_box"),
        )
        .select("province", "month", F.coalesce("province_id", F.lit(0)).alias("province_id"), "total_month_box")
    )
