"""Revenue to date: running sums over months, per film, actor, director and genre.

Each table is a running sum over ``(key, month)`` rows that were first
aggregated, so the window partitions hold one row per month of a key, even for
people who appear in many films. A key has rows only in months with input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import year_of

MAINLAND = "中国大陆"
CHINA = "中国"


def running_totals(per_month: DataFrame, keys: list[str], amounts: dict[str, str]) -> DataFrame:
    """Add each ``amounts`` source column's running sum, over months, per ``keys``."""
    window = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select(*keys, "month", *[F.sum(src).over(window).alias(dst) for src, dst in amounts.items()])


def filter_origin(film_months: DataFrame, origin: str, exact: bool) -> DataFrame:
    """Exact origin match, or ``contains`` (so 中国 also admits 中国香港); null fails both."""
    loc: Column = F.col("location")
    return film_months.where(loc == origin if exact else loc.contains(origin))


def with_director(film_months: DataFrame) -> DataFrame:
    """Film-months whose director is neither null nor empty."""
    return film_months.where(F.length("director") > 0)


def _sum_by(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys, "month").agg(F.sum("total_box").alias("total_box"), F.sum("online_box").alias("online_box"))


def film_cumulative(film_months: DataFrame) -> DataFrame:
    """Each film's revenue to date, month by month."""
    return running_totals(film_months, ["movie_name"], {"total_box": "total_box", "online_box": "online_box"})


def mainland_actor_months(film_months: DataFrame) -> DataFrame:
    """(actor, month) sums of mainland film-months, crediting every listed actor in full."""
    exploded = filter_origin(film_months, MAINLAND, exact=True).withColumn("actor", F.explode("actors"))
    return _sum_by(exploded, ["actor"]).withColumn("year", year_of("month"))


def actor_year_to_date(film_months: DataFrame) -> DataFrame:
    """Year-to-date revenue per actor from mainland films, restarting each calendar year."""
    per_month = mainland_actor_months(film_months)
    out = running_totals(per_month, ["actor", "year"], {"total_box": "total_year_box", "online_box": "online_year_box"})
    return out.select("actor", "year", "month", "total_year_box", "online_year_box")


def director_genre_months(film_months: DataFrame) -> DataFrame:
    """(director, genre, month) sums for films whose origin mentions China."""
    chinese = with_director(filter_origin(film_months, CHINA, exact=False))
    return _sum_by(chinese.withColumn("genre", F.explode("type")), ["director", "genre"]).withColumnRenamed(
        "genre", "type"
    )


def director_genre_cumulative(film_months: DataFrame) -> DataFrame:
    """Revenue to date per director and genre, films whose origin mentions China."""
    return running_totals(
        director_genre_months(film_months), ["director", "type"], {"total_box": "total_box", "online_box": "online_box"}
    )


def actor_genre_months(film_months: DataFrame) -> DataFrame:
    """(actor, genre, month) sums over every actor x genre pair of films whose origin mentions China.

    Pairs are generated after the monthly rollup, so the fan-out multiplies
    film-months, not daily rows.
    """
    chinese = filter_origin(film_months, CHINA, exact=False)
    pairs = chinese.withColumn("actor", F.explode("actors")).withColumn("genre", F.explode("type"))
    return _sum_by(pairs, ["actor", "genre"]).withColumnRenamed("genre", "type")


def actor_genre_cumulative(film_months: DataFrame) -> DataFrame:
    """Revenue to date per actor and genre pair, films whose origin mentions China."""
    return running_totals(
        actor_genre_months(film_months), ["actor", "type"], {"total_box": "total_box", "online_box": "online_box"}
    )
