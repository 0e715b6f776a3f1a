"""What the animated charts and the dashboard show: leaders as of each month, and all answers in served order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import cumulative, reports, rollups
from marquee.operators.ordinals import global_ordinal

PLACES = 20
ANSWER_COLUMNS = {
    "month": "string", "name": "string", "type": "string", "total_box": "bigint", "online_box": "bigint",
    "percent": "double", "province_id": "int",
}


def _place() -> Column:
    """Each row's place in its month: by total, ties by name. A filter on it keeps Spark from shuffling the rest."""
    return F.row_number().over(Window.partitionBy("month").orderBy(F.desc("total_box"), "name"))


def film_frames(film_months: DataFrame, n: int = PLACES) -> DataFrame:
    """The ``n`` films with the highest revenue to date as of every month, those without input in it included.

    A film's total holds from one of its months to the next. Totals never fall, so
    a film that is not among the leaders of a month in which it earned is not
    among them later either, until it earns again. Only the first ``n`` earners of
    each month are therefore spread over the months for which their totals hold.
    """
    months = film_months.select(F.sort_array(F.collect_set("month"))).scalar()  # one entry per calendar month
    totals = cumulative.film_cumulative(film_months).select(
        F.col("movie_name").alias("name"), "month", "total_box", "online_box",
        F.lead("month").over(Window.partitionBy("movie_name").orderBy("month")).alias("until"))
    earners = totals.withColumn("place", _place()).where(F.col("place") <= n)
    holds = F.filter("months", lambda m: (m >= F.col("since")) & F.coalesce(m < F.col("until"), F.lit(True)))
    held = earners.withColumnRenamed("month", "since").withColumn("months", months).select(
        F.explode(holds).alias("month"), "name", "total_box", "online_box")
    return held.withColumn("rank", _place()).where(F.col("rank") <= n)


def actor_frames(actor_ytd: DataFrame, n: int = PLACES) -> DataFrame:
    """The ``n`` actors with the highest year-to-date revenue among those with input in each month."""
    rows = actor_ytd.select(
        "month", F.col("actor").alias("name"), F.col("total_year_box").alias("total_box"), F.col("online_year_box").alias("online_box"))
    return rows.withColumn("rank", _place()).where(F.col("rank") <= n)


def chart_frames(film_months: DataFrame, n: int = PLACES) -> DataFrame:
    """The frames of both animated charts, one row per place: ``chart``, ``month``, ``rank``, ``name`` and amounts."""
    frames = {"film_box": film_frames(film_months, n), "actor_box": actor_frames(cumulative.actor_year_to_date(film_months), n)}
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(chart).alias("chart"), "month", F.col("rank").cast("int").alias("rank"), "name", "total_box", "online_box")
        for chart, rows in frames.items()])


def dashboard_answers(film_months: DataFrame, province_months: DataFrame) -> DataFrame:
    """The rows of all eight dashboard answers with their 0-based place ``pos`` in the answer that ``chart`` names.

    Answers that show a development come month by month, leaderboards by falling
    total; ties go by name, then type. Columns that an answer lacks are null. All
    answers are sorted and numbered together, spread over the cluster.
    """
    genre_months, col = rollups.genre_month(film_months), F.col
    by_month = {
        "type_box": (genre_months, {"total_box": "total_month_box", "online_box": "online_month_box"}),
        "total_box": (rollups.market_month(film_months), {"total_box": "total_month_box", "online_box": "online_month_box"}),
        "location_box": (rollups.origin_share(film_months), {"name": "location", "percent": "box_percent"}),
        "area_box": (reports.latest_provinces(province_months), {"name": "province", "total_box": "total_month_box"}),
    }
    by_total = {
        "film_box": (reports.latest_film_totals(film_months), {"name": "movie_name"}),
        "director_type_box": (reports.latest_director_genre(film_months), {"name": "director"}),
        "actor_type_box": (reports.latest_actor_genre(film_months), {"name": "actor"}),
        "actor_box": (reports.top_actors(cumulative.actor_year_to_date(film_months)),
                      {"name": "actor", "total_box": "total_year_box", "online_box": "online_year_box"}),
    }

    def answer(chart: str, rows: DataFrame, named: dict[str, str]) -> DataFrame:
        source = {c: named.get(c, c) for c in ANSWER_COLUMNS}
        values = [(col(source[c]) if source[c] in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in ANSWER_COLUMNS.items()]
        return rows.select(F.lit(chart).alias("chart"), *values)

    rows = reduce(DataFrame.unionByName, [answer(chart, *parts) for chart, parts in (by_month | by_total).items()])
    developing = col("chart").isin(*by_month)
    rows = rows.withColumn("_month", F.when(developing, col("month"))).withColumn("_total", F.when(~developing, -col("total_box")))
    numbered = global_ordinal(rows, ["_month", "_total", "name", "type"], "pos", group_col="chart")
    return numbered.select("chart", "pos", *ANSWER_COLUMNS)
