"""Dashboard reports: leaderboards, newest rows per key and chart series.

The newest-per-key reports use plain aggregates (``max(month)`` with sums, or
``max_by``) rather than sorting a history. Top-n reports sort inside the plan
with a limit, which Spark runs as a partial top-n per partition
(``TakeOrderedAndProject``). Rows of the "newest month" are found by an
equi-join with the one-row ``max(month)`` aggregate, and a single label such
as ``as_of`` is a scalar subquery; neither brings data back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import year_of
from marquee.operators import cumulative

# Genres and origins shown on the dashboard charts by default.
SERIES_GENRES = ("剧情", "犯罪", "动画", "动作", "科幻", "爱情", "喜剧")
GRID_GENRES = ("剧情", "冒险", "犯罪", "惊悚", "悬疑", "动画", "动作", "科幻", "战争", "爱情", "喜剧")
MATRIX_GENRES = ("战争", "动作", "喜剧", "动画", "科幻", "剧情", "爱情")
SERIES_ORIGINS = ("中国大陆", "中国香港", "美国", "印度", "日本")

# Season months, in slot order.
ONLINE_OFF_SEASON = ("03", "04")
ONLINE_HOLIDAY = ("01", "08")
GAP_HOLIDAY = ("01", "02", "08", "10")
GAP_OFF_SEASON = ("03", "04", "06", "11")


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n.

    ``limit`` after ``orderBy`` is a top-n; the rank window then runs over at
    most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def latest_film_totals(film_months: DataFrame) -> DataFrame:
    """Each film's newest month and revenue to date (its all-time sums), biggest first."""
    return (
        film_months.groupBy("movie_name")
        .agg(F.max("month").alias("month"), F.sum("total_box").alias("total_box"), F.sum("online_box").alias("online_box"))
        .orderBy(F.desc("total_box"), "movie_name")
    )


def latest_director_genre(film_months: DataFrame) -> DataFrame:
    """Newest month and revenue to date per director and genre (origin mentions China)."""
    return (
        cumulative.director_genre_months(film_months)
        .groupBy("director", "type")
        .agg(F.max("month").alias("month"), F.sum("total_box").alias("total_box"))
        .orderBy(F.desc("total_box"), "director", "type")
    )


def latest_actor_genre(film_months: DataFrame) -> DataFrame:
    """Newest month and revenue to date per actor and genre (origin mentions China)."""
    return (
        cumulative.actor_genre_months(film_months)
        .groupBy("actor", "type")
        .agg(F.max("month").alias("month"), F.sum("total_box").alias("total_box"))
        .orderBy(F.desc("total_box"), "actor", "type")
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """The newest row per key: ``values`` of the row with the largest ``order``."""
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order))
    return df.groupBy(*keys).agg(F.max(order).alias(order), newest.alias("_v")).select(*keys, order, "_v.*")


def latest_genre_month(genre_months: DataFrame) -> DataFrame:
    """Each genre's revenue in the newest month in which it earned anything."""
    return latest_per_key(genre_months, ["type"], "month", ["total_month_box", "online_month_box"])


def latest_actor_year(film_months: DataFrame) -> DataFrame:
    """Per actor and year, the newest month and the whole year's mainland revenue."""
    return (
        cumulative.mainland_actor_months(film_months)
        .groupBy("actor", "year")
        .agg(
            F.max("month").alias("month"),
            F.sum("total_box").alias("total_year_box"),
            F.sum("online_box").alias("online_year_box"),
        )
    )


def top_films(film_months: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` films with the highest revenue to date, labelled with the newest month of all films."""
    as_of = film_months.select(F.max("month")).scalar()
    totals = film_months.groupBy("movie_name").agg(
        F.sum("total_box").alias("total_box"), F.sum("online_box").alias("online_box")
    )
    top = _ranked(totals, [F.desc("total_box"), F.asc("movie_name")], n)
    return top.select("rank", "movie_name", "total_box", "online_box", as_of.alias("as_of"))


def top_actors(actor_ytd: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` actors with the highest year-to-date revenue among those with input in the newest month."""
    current = newest_month_rows(actor_ytd)
    top = _ranked(current, [F.desc("total_year_box"), F.asc("actor")], n)
    return top.select("rank", "actor", "month", "total_year_box", "online_year_box")


def newest_month_rows(df: DataFrame) -> DataFrame:
    """Rows of ``df`` in its newest month.

    An equi-join with the one-row ``max(month)`` aggregate (broadcast: one row)
    keeps both sides in one plan, so the input is computed once and its
    exchange reused.
    """
    newest = df.agg(F.max("month").alias("month"))
    return df.join(F.broadcast(newest), "month").select(*df.columns)


def latest_provinces(province_months: DataFrame) -> DataFrame:
    """All province rows of the newest month; empty input gives no rows."""
    return newest_month_rows(province_months)


def top_genres(genre_months: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` genres with the highest revenue in the newest month."""
    top = _ranked(newest_month_rows(genre_months), [F.desc("total_month_box"), F.asc("type")], n)
    return top.select("rank", "type", "month", "total_month_box", "online_month_box")


def person_genre_matrix(
    cells_to_date: DataFrame, people: Sequence[str] | None = None, genres: Sequence[str] = MATRIX_GENRES,
    n_people: int = 11, person: str = "actor", index: str = "person_index",
) -> DataFrame:
    """Cells (person, genre) of chosen people and genres with each person's list position.

    ``person`` names the column of people: actors or directors. Without
    ``people``, the ``n_people`` of them with the largest sum over their
    cells are chosen (ties by name). The chosen list has at most ``n_people``
    rows, so joining it back is a broadcast of a bounded table.
    """
    spark = cells_to_date.sparkSession
    if people is None:
        ranked = (
            cells_to_date.groupBy(person)
            .agg(F.sum("total_box").alias("s"))
            .orderBy(F.desc("s"), person)
            .limit(n_people)
        )
        chosen = ranked.withColumn(
            index, (F.row_number().over(Window.orderBy(F.desc("s"), person)) - 1).cast("int")
        ).select(person, index)
    else:
        chosen = spark.createDataFrame(list(zip(people, range(len(people)))), f"{person} string, {index} int")
    cells = cells_to_date.where(F.col("type").isin(list(genres)))
    return cells.join(F.broadcast(chosen), person).select(person, index, "type", "total_box")


def _slot_grid(years: DataFrame, n_slots: int) -> DataFrame:
    return years.select("year", F.explode(F.sequence(F.lit(0), F.lit(n_slots - 1))).alias("slot"))


def _month_for(months: Sequence[str]) -> F.Column:
    return F.concat(F.col("year"), F.lit("-"), F.element_at(F.array(*[F.lit(m) for m in months]), F.col("slot") + 1))


def online_share_by_season(
    market_months: DataFrame, off_season: Sequence[str] = ONLINE_OFF_SEASON, holiday: Sequence[str] = ONLINE_HOLIDAY
) -> DataFrame:
    """Online share of monthly revenue, off-season against holiday months, paired by (year, slot).

    A month without valid rows counts 0; a month whose total is 0 has no share (null).
    """
    share = market_months.select(
        "month",
        F.try_divide(F.col("online_month_box").cast("double"), F.col("total_month_box")).alias("share"),
        F.lit(True).alias("present"),
    )
    years = market_months.select(year_of("month").alias("year")).distinct()
    grid = _slot_grid(years, max(len(off_season), len(holiday)))
    off = share.select(F.col("month").alias("off_month"), F.col("share").alias("off_share"), F.col("present").alias("off_present"))
    hol = share.select(F.col("month").alias("hol_month"), F.col("share").alias("hol_share"), F.col("present").alias("hol_present"))
    out = (
        grid.withColumn("off_month", _month_for(off_season))
        .withColumn("hol_month", _month_for(holiday))
        .join(off, "off_month", "left")
        .join(hol, "hol_month", "left")
    )
    return out.select(
        "year",
        F.col("slot").cast("int").alias("slot"),
        F.when(F.col("off_present"), F.col("off_share")).otherwise(F.lit(0.0)).alias("off_season_share"),
        F.when(F.col("hol_present"), F.col("hol_share")).otherwise(F.lit(0.0)).alias("holiday_share"),
    )


def origin_share_gap(
    origin_shares: DataFrame, spark: SparkSession, origin_a: str = "中国大陆", origin_b: str = "美国",
    first_year: int = 2012, last_year: int = 2017,
    holiday: Sequence[str] = GAP_HOLIDAY, off_season: Sequence[str] = GAP_OFF_SEASON,
) -> DataFrame:
    """Share of origin a minus share of origin b, holiday against off-season months, per (year, slot)."""
    gaps = (
        origin_shares.where(F.col("location").isin(origin_a, origin_b))
        .where(F.col("month").between(f"{first_year}-01", f"{last_year}-12"))
        .groupBy("month")
        .agg(
            (
                F.sum(F.when(F.col("location") == origin_a, F.coalesce("box_percent", F.lit(0.0))).otherwise(0.0))
                - F.sum(F.when(F.col("location") == origin_b, F.coalesce("box_percent", F.lit(0.0))).otherwise(0.0))
            ).alias("gap")
        )
    )
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("string").alias("year"))
    grid = _slot_grid(years, max(len(holiday), len(off_season)))
    hol = gaps.select(F.col("month").alias("hol_month"), F.col("gap").alias("holiday_gap"))
    off = gaps.select(F.col("month").alias("off_month"), F.col("gap").alias("off_season_gap"))
    out = (
        grid.withColumn("hol_month", _month_for(holiday))
        .withColumn("off_month", _month_for(off_season))
        .join(F.broadcast(hol), "hol_month", "left")
        .join(F.broadcast(off), "off_month", "left")
    )
    return out.select(
        "year",
        F.col("slot").cast("int").alias("slot"),
        F.coalesce("holiday_gap", F.lit(0.0)).alias("holiday_gap"),
        F.coalesce("off_season_gap", F.lit(0.0)).alias("off_season_gap"),
    )


def _month_by_item_grid(months: DataFrame, items: Sequence[str], item_col: str) -> DataFrame:
    """Every (month, item) pair, items with their 0-based position; built by a generator, not a join."""
    arr = F.array(*[F.struct(F.lit(v).alias(item_col), F.lit(i).alias("item_index")) for i, v in enumerate(items)])
    return months.select("month", F.inline(arr))


def genre_series(genre_months: DataFrame, genres: Sequence[str] = SERIES_GENRES) -> DataFrame:
    """Monthly revenue of chosen genres, zero-filled over every month having any genre revenue."""
    months = genre_months.select("month").distinct()
    grid = _month_by_item_grid(months, genres, "type")
    chosen = genre_months.where(F.col("type").isin(list(genres))).select("month", "type", "total_month_box")
    return grid.join(chosen, ["month", "type"], "left").select(
        "month", "type", F.coalesce("total_month_box", F.lit(0).cast("bigint")).alias("total_month_box")
    )


def origin_series(
    origin_shares: DataFrame, origins: Sequence[str] = SERIES_ORIGINS, start: str = "2017-01", end: str = "2017-12"
) -> DataFrame:
    """Monthly shares of chosen origins over ``start..end``, zero where an origin has no revenue."""
    in_range = origin_shares.where(F.col("month").between(start, end))
    months = in_range.select("month").distinct()
    grid = _month_by_item_grid(months, origins, "location")
    chosen = in_range.where(F.col("location").isin(list(origins))).select(
        "month", "location", "box_percent", F.lit(True).alias("present")
    )
    return grid.join(chosen, ["month", "location"], "left").select(
        "month", "location", F.when(F.col("present"), F.col("box_percent")).otherwise(F.lit(0.0)).alias("box_percent")
    )


def genre_grid(genre_months: DataFrame, genres: Sequence[str] = GRID_GENRES) -> DataFrame:
    """Dense month x genre grid of revenue with each genre's index and the grid maximum."""
    months = genre_months.select("month").distinct()
    grid = _month_by_item_grid(months, genres, "type")
    chosen = genre_months.where(F.col("type").isin(list(genres))).select("month", "type", "total_month_box")
    dense = grid.join(chosen, ["month", "type"], "left").select(
        "month",
        "type",
        F.coalesce("total_month_box", F.lit(0).cast("bigint")).alias("box"),
        F.col("item_index").cast("int").alias("genre_index"),
    )
    # The grid holds (calendar months x listed genres) rows, so one window over it is bounded and
    # avoids computing the genre totals a second time for the maximum.
    return dense.withColumn("max_box", F.max("box").over(Window.partitionBy()))


def province_map(province_months: DataFrame, regions: DataFrame) -> DataFrame:
    """Newest month's revenue of every display region, 0 where the feed has none, with the maximum."""
    newest_value = province_months.select(F.max("month")).scalar()
    newest = newest_month_rows(province_months).select(
        F.col("province").alias("feed_name"), F.col("total_month_box").alias("box")
    )
    joined = regions.join(newest, "feed_name", "left").select(
        "region_id",
        "region",
        newest_value.alias("month"),
        F.coalesce("box", F.lit(0).cast("bigint")).alias("total_month_box"),
    )
    return joined.withColumn("max_box", joined.select(F.max("total_month_box")).scalar())


def province_map_legend(province_months: DataFrame) -> DataFrame:
    """Title and colour-scale labels of the province map: the newest month's largest amount in hundreds of millions."""
    newest = newest_month_rows(province_months)
    top = newest.groupBy("month").agg(F.greatest(F.max("total_month_box"), F.lit(0)).cast("bigint").alias("max_box"))
    hundred_millions = F.col("max_box").cast("decimal(19,0)") / F.lit(100_000_000).cast("decimal(9,0)")
    label = F.concat(F.round(hundred_millions, 2).cast("decimal(20,2)").cast("string"), F.lit("亿"))
    return top.select("month", F.concat(F.lit("中国省份票房地图 "), "month").alias("title"), "max_box",
                      label.alias("max_label"), F.lit("0").alias("min_label"))
