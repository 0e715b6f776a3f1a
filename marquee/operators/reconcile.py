"""Reconciling the online ticketing snapshots with the market-wide ranking.

The online feed lists each film's *cumulative* online revenue per snapshot;
the market feed lists each film's day revenue under an official title. Titles
are aliased by ordered rules and reduced to a lossy key; a same-day market
entry with the same non-empty key supplies the day total. Instead of comparing
every pair of titles, each side computes its key once and the sides meet in
an equi-join on ``(day, key)``, after the market side is reduced to one row
per join key so no row fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import apply_aliases, empty_array, parse_amount, title_key


def compact_to_iso(day: F.Column) -> F.Column:
    """``yyyyMMdd`` to ``yyyy-MM-dd``; text that is not such a day gives null."""
    return F.date_format(F.try_to_timestamp(day, F.lit("yyyyMMdd")), "yyyy-MM-dd")


def online_entries(online_day: DataFrame) -> DataFrame:
    """One row per listed film of every snapshot, with its 0-based position."""
    return online_day.select(
        "snap_id", F.col("time").alias("snap_day"), F.posexplode("film_detail").alias("pos", "e")
    ).withColumn("time", compact_to_iso(F.col("snap_day")))


def conform_sales(online_day: DataFrame) -> DataFrame:
    """Flatten snapshots to one row per listed film, defaulting missing attributes."""
    e = F.col("e")
    return online_entries(online_day).select(
        "snap_id",
        F.col("pos").cast("int").alias("pos"),
        "time",
        e["name"].alias("name"),
        e["total_box"].alias("cumulative_box"),
        e["waste"].alias("waste"),
        e["man_time"].alias("man_time"),
        e["duration"].alias("duration"),
        F.coalesce(e["location"], F.lit("")).alias("location"),
        F.coalesce(e["actors"], empty_array()).alias("actors"),
        F.coalesce(e["tag"], empty_array()).alias("type"),
        F.coalesce(e["director"], F.lit("")).alias("director"),
    )


def sales_entries(online_sales: DataFrame) -> DataFrame:
    """Daily online sales read from web pages, with the columns of :func:`conform_sales` and the ``page`` they stood on."""
    return online_sales.select(
        "page", "pos", F.date_format("day", "yyyy-MM-dd").alias("time"), "name", F.col("total_box").alias("cumulative_box"),
        F.coalesce("location", F.lit("")).alias("location"), F.coalesce("actors", empty_array()).alias("actors"),
        F.coalesce("tag", empty_array()).alias("type"), F.coalesce("director", F.lit("")).alias("director"))


def with_title_key(df: DataFrame, name_col: str, aliases, stops, aliased_col: str = "aliased",
                   key_col: str = "title_key") -> DataFrame:
    """Add the aliased title and its matching key."""
    return df.withColumn(aliased_col, apply_aliases(name_col, aliases)).withColumn(
        key_col, title_key(F.col(aliased_col), stops)
    )


def cumulative_to_daily(observations: DataFrame, name_col: str = "movie_name",
                        order_cols: tuple[str, ...] = ("snap_day", "snap_id", "pos"),
                        block: F.Column | None = None, pass_nulls: bool = False) -> DataFrame:
    """Daily amounts from cumulative ones: each observation minus the previous one of the same film.

    The first observation keeps its whole value; drops (negative results) and
    repeats (zeros) stay, so the daily amounts always sum to the last value. An
    unknown value gives an unknown difference, and so does the one after it; with
    ``pass_nulls``, the next known value is compared with the last known one.

    A much-reported title must not land in one task, so the series is cut into
    blocks (by default the month of the first ordering column, which must be a
    ``yyyyMMdd`` or ``yyyy-MM-dd`` day): differences are taken within each
    (film, block), and the first observation of a block is differenced against
    the last observation of the film's previous block, found from one summary
    row per (film, block).
    """
    order = [F.col(c) for c in order_cols]
    block = block if block is not None else F.substring(F.regexp_replace(order_cols[0], "-", ""), 1, 6)
    obs = observations.withColumn("_block", block)
    local = Window.partitionBy(name_col, "_block").orderBy(*order)
    if pass_nulls:
        return _between_known(obs, name_col, local, order)
    obs = obs.withColumn("_prev", F.lag("cumulative_box", 1).over(local)).withColumn(
        "_first", F.row_number().over(local) == 1
    )
    ends = obs.groupBy(name_col, "_block").agg(F.max_by("cumulative_box", F.struct(*order)).alias("_last"))
    by_block = Window.partitionBy(name_col).orderBy("_block")
    ends = ends.withColumn("_before", F.lag("_last", 1).over(by_block)).withColumn(
        "_has_before", F.lag(F.lit(True), 1).over(by_block)
    )
    joined = obs.join(ends.select(name_col, "_block", "_before", "_has_before"), [name_col, "_block"], "left")
    first_prev = F.when(F.col("_has_before"), F.col("_before")).otherwise(F.lit(0))
    prev = F.when(F.col("_first"), first_prev).otherwise(F.col("_prev"))
    return joined.withColumn("online_box", F.col("cumulative_box") - prev).drop(
        "_block", "_prev", "_first", "_before", "_has_before")


def _between_known(obs: DataFrame, name_col: str, local: Window, order: list[F.Column]) -> DataFrame:
    """Differences between known values: the last one before an observation is in its block or carried over from earlier ones."""
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    known = F.col("cumulative_box").isNotNull()
    ends = obs.groupBy(name_col, "_block").agg(F.max_by("cumulative_box", F.when(known, F.struct(*order))).alias("_last"))
    carried = F.last("_last", ignorenulls=True).over(earlier(Window.partitionBy(name_col).orderBy("_block")))
    before = F.coalesce(F.last("cumulative_box", ignorenulls=True).over(earlier(local)), "_carried", F.lit(0))
    joined = obs.join(ends.select(name_col, "_block", carried.alias("_carried")), [name_col, "_block"], "left")
    return joined.withColumn("online_box", F.col("cumulative_box") - before).drop("_block", "_carried")


def market_entries(market_day: DataFrame) -> DataFrame:
    """One row per ranked film of each market day."""
    return market_day.select(
        "snap_id", F.col("data_total.time").alias("time"), F.posexplode("data_movie").alias("pos", "m")
    )


def title_keys(online_day: DataFrame, market_day: DataFrame, aliases, stops) -> DataFrame:
    """Every distinct raw title of both feeds with its aliased form and key."""
    titles = (
        online_day.select(F.explode("film_detail.name").alias("title"))
        .union(market_day.select(F.explode("data_movie.movieName").alias("title")))
        .where(F.col("title").isNotNull())
        .distinct()
    )
    return with_title_key(titles, "title", aliases, stops).select("title", "aliased", "title_key")


def _market_keys(market_day: DataFrame, aliases, stops) -> DataFrame:
    m = market_entries(market_day).select(
        "time", "snap_id", "pos", F.col("m.movieName").alias("market_name"), F.col("m.boxOffice").alias("box_office")
    )
    return with_title_key(m, "market_name", aliases, stops, "market_aliased").where(F.col("title_key") != "")


def _keyed_online(online_day: DataFrame, aliases, stops) -> DataFrame:
    return with_title_key(conform_sales(online_day), "name", aliases, stops, "movie_name")


def keyed_feeds(online_day: DataFrame, market_day: DataFrame, aliases, stops) -> tuple[DataFrame, DataFrame]:
    """Both feeds flattened with aliased titles and keys: ``(online entries, market entries with a key)``.

    Jobs writing several outputs persist these two frames so the rules run once.
    """
    return _keyed_online(online_day, aliases, stops), _market_keys(market_day, aliases, stops)


def match_flags_keyed(online: DataFrame, market: DataFrame) -> DataFrame:
    keys = market.select("time", "title_key").distinct().withColumn("matched", F.lit(True))
    return online.join(keys, ["time", "title_key"], "left").withColumn("matched", F.coalesce("matched", F.lit(False)))


def unmatched_keyed(online: DataFrame, market: DataFrame) -> DataFrame:
    keys = market.select("time", "title_key").distinct()
    return online.join(keys, ["time", "title_key"], "left_anti").select(
        "name", "time", F.col("cumulative_box").alias("online_box")
    )


def match_flags(online_day: DataFrame, market_day: DataFrame, aliases, stops) -> DataFrame:
    """Online entries with ``matched``: a same-day market entry has the same non-empty key."""
    return match_flags_keyed(*keyed_feeds(online_day, market_day, aliases, stops))


def unmatched_titles(online_day: DataFrame, market_day: DataFrame, aliases, stops) -> DataFrame:
    """Online entries with no same-day market match: raw name, day and cumulative online amount."""
    return unmatched_keyed(*keyed_feeds(online_day, market_day, aliases, stops))


def match_summary(flags: DataFrame) -> DataFrame:
    """Counts of processed (all), missed and matched online entries."""
    return flags.agg(
        F.count(F.lit(1)).alias("processed"), F.count_if(~F.col("matched")).alias("missed")
    ).withColumn("matched", F.col("processed") - F.col("missed"))


def reconcile_feeds(online_day: DataFrame, market_day: DataFrame, aliases, stops) -> DataFrame:
    """Daily film facts: the online entry's daily amount plus the matched market day total.

    Among same-day market entries with the entry's key, an exact aliased-name
    match wins, then the smaller snapshot, then the array position. The market
    side is reduced to one row per ``(day, key, name)`` and one per
    ``(day, key)`` before joining, so each online entry meets at most one row
    in each join.
    """
    return reconcile_keyed(*keyed_feeds(online_day, market_day, aliases, stops))


def reconcile_keyed(online_keyed: DataFrame, market: DataFrame, order_cols: tuple[str, ...] = ("time", "snap_id", "pos"),
                    pass_nulls: bool = False) -> DataFrame:
    """``reconcile_feeds`` over already keyed feeds; see :func:`cumulative_to_daily` for the other arguments."""
    order = F.struct("snap_id", "pos")
    exact = market.groupBy("time", "title_key", F.col("market_aliased").alias("movie_name")).agg(
        F.min_by("box_office", order).alias("exact_box"), F.lit(True).alias("exact_found")
    )
    by_key = market.groupBy("time", "title_key").agg(
        F.min_by("box_office", order).alias("key_box"), F.lit(True).alias("key_found")
    )
    online = cumulative_to_daily(online_keyed, order_cols=order_cols, pass_nulls=pass_nulls)
    joined = online.join(exact, ["time", "title_key", "movie_name"], "left").join(by_key, ["time", "title_key"], "left")
    total = F.when(F.col("exact_found"), F.col("exact_box")).when(F.col("key_found"), F.col("key_box"))
    return joined.select(
        "time", "movie_name", total.alias("total_box"), "online_box", "location", "actors", "type", "director"
    )


def market_counts(market_day: DataFrame) -> DataFrame:
    """The market ranking's text counts of seats, screenings, admissions and tickets as integers."""
    return market_entries(market_day).select(
        "snap_id",
        F.col("pos").cast("int").alias("pos"),
        "time",
        F.col("m.movieName").alias("movie_name"),
        parse_amount(F.col("m.seat")).alias("seat"),
        parse_amount(F.col("m.showCount")).alias("show_count"),
        parse_amount(F.col("m.person")).alias("person"),
        parse_amount(F.col("m.tickes")).alias("tickets"),
    )
