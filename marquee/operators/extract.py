"""Stored web payloads to tables: ranking responses, province responses, online sales pages,
film detail pages, catalogue credit pages and lifetime listings.

JSON bodies are parsed natively (``from_json`` / VARIANT); HTML bodies go
through the shared HTML pass. Exact duplicate payloads are dropped before any
parsing, and only one page per film or url is parsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import (
    amount_from_text,
    clean_cast,
    film_id_from_url,
    parse_amount,
    parse_duration,
    parse_percent,
    parse_release_day,
)
from marquee.sources import html_pass

API_KINDS = ("ranking", "summary", "origin_mix", "genre_mix", "province", "city", "cinema", "theater")

RANKING_FIELDS = [
    "rank", "id", "movieName", "boxOfficeIndexNum", "popShowIndexNum", "showDays", "boxofficeNum",
    "totalBoxofficeNum", "boxOfficeRate", "scheduleRate", "ticketSeatRate", "avgPerson", "seat", "showCount",
    "person", "tickes", "releaseDay",
]


def distinct_payloads(payloads: DataFrame, kind: str) -> DataFrame:
    """Successful (HTTP 200) payloads of one kind, exact duplicates counted once."""
    return payloads.where((F.col("kind") == kind) & (F.col("status") == 200)).dropDuplicates()


def _variant(body: Column) -> Column:
    return F.try_parse_json(body)


def _data_present(v: Column) -> Column:
    """The body has a ``data`` value that is neither null nor an empty array, object or string."""
    data = F.try_variant_get(v, "$.data", "variant")
    kind = F.schema_of_variant(data)
    as_text = F.try_variant_get(v, "$.data", "string")
    empty = (
        kind.isNull() | (kind == "VOID")
        | (kind.startswith("ARRAY") & (F.coalesce(F.size(F.try_variant_get(v, "$.data", "array<variant>")), F.lit(0)) == 0))
        | (kind.startswith("OBJECT") & (F.size(F.coalesce(F.try_variant_get(v, "$.data", "map<string,variant>"),
                                                           F.create_map().cast("map<string,variant>"))) == 0))
        | ((kind == "STRING") & (as_text == ""))
    )
    return ~empty


def _success(v: Column) -> Column:
    return F.try_variant_get(v, "$.status", "string") == "success"


def unwrap_responses(payloads: DataFrame) -> DataFrame:
    """The ``data`` part (as JSON text) of every successful API response, duplicates included."""
    v = _variant(F.col("body"))
    kept = payloads.where(F.col("kind").isin(*API_KINDS)).withColumn("_v", v).where(
        F.col("_v").isNotNull() & (_success(F.col("_v")) | ((F.col("status") == 200) & _data_present(F.col("_v"))))
    )
    return kept.select("day", "kind", "url", F.to_json(F.try_variant_get("_v", "$.data", "variant")).alias("data"))


def usable_responses(payloads: DataFrame, kind: str) -> DataFrame:
    """HTTP 200 responses of ``kind`` whose JSON body says success and carries non-empty data."""
    v = _variant(F.col("body"))
    return (
        distinct_payloads(payloads, kind).withColumn("_v", v)
        .where(F.col("_v").isNotNull() & _success(F.col("_v")) & _data_present(F.col("_v")))
    )


def crawl_gaps(payloads: DataFrame, first: str, last: str, kinds: Sequence[str] = API_KINDS) -> DataFrame:
    """The days from ``first`` to ``last``, both included, for which no response of a kind is usable.

    ``attempts`` counts that day's stored responses of the kind; 0 if the day was never fetched.
    """
    v = _variant(F.col("body"))
    usable = F.coalesce((F.col("status") == 200) & _success(v) & _data_present(v), F.lit(False))
    tried = payloads.where(F.col("kind").isin(*kinds)).groupBy("kind", "day").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(usable).alias("usable"))
    days = payloads.sparkSession.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("day"))
    expected = days.select(F.explode(F.array(*map(F.lit, kinds))).alias("kind"), "day")
    return expected.join(tried, ["kind", "day"], "left").where(~F.coalesce("usable", F.lit(False))).select(
        "kind", "day", F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"))


def parse_daily_ranking(payloads: DataFrame) -> DataFrame:
    """One typed row per ranked film of each usable daily ranking response."""
    fields = ", ".join(f"`{f}` string" for f in RANKING_FIELDS)
    body = F.from_json("body", f"struct<data: array<struct<{fields}>>>")
    rows = usable_responses(payloads, "ranking").select(
        "day", F.posexplode(body["data"]).alias("pos", "d")
    )
    d = F.col("d")

    def text(name):
        return d[name]

    return rows.select(
        "day",
        F.col("pos").cast("int").alias("pos"),
        text("rank").try_cast("int").alias("rank"),
        text("id").alias("id"),
        text("movieName").alias("movieName"),
        text("boxOfficeIndexNum").try_cast("double").alias("boxOfficeIndexNum"),
        text("popShowIndexNum").try_cast("double").alias("popShowIndexNum"),
        F.trim(text("showDays")).try_cast("int").alias("showDays"),
        text("boxofficeNum").try_cast("bigint").alias("boxOffice"),
        text("totalBoxofficeNum").try_cast("bigint").alias("totalBoxOffice"),
        parse_percent(text("boxOfficeRate")).alias("boxOfficeRate"),
        parse_percent(text("scheduleRate")).alias("scheduleRate"),
        parse_percent(text("ticketSeatRate")).alias("ticketSeatRate"),
        F.trim(text("avgPerson")).try_cast("int").alias("avgPerson"),
        text("seat").alias("seat"),
        text("showCount").alias("showCount"),
        text("person").alias("person"),
        text("tickes").alias("tickes"),
        parse_release_day(text("releaseDay")).alias("releaseDay"),
    )


def area_daily_from_responses(payloads: DataFrame) -> DataFrame:
    """Daily province revenue facts from usable province ranking responses."""
    schema = "struct<data: array<struct<provinceId: string, provinceName: string, boxoffice: string>>>"
    rows = usable_responses(payloads, "province").select(
        "day", F.explode(F.from_json("body", schema)["data"]).alias("d")
    )
    return rows.select(
        F.date_format("day", "yyyy-MM-dd").alias("time"),
        F.trim(F.col("d.provinceId")).try_cast("int").alias("province_id"),
        F.col("d.provinceName").alias("province"),
        parse_amount(F.col("d.boxoffice")).alias("box"),
    )


def _data_per_day(payloads: DataFrame, kind: str, as_col: str) -> DataFrame:
    """Per day, the ``data`` JSON of the usable ``kind`` response with the smallest body text."""
    usable = usable_responses(payloads, kind)
    return usable.groupBy(F.date_format("day", "yyyy-MM-dd").alias("time")).agg(
        F.min_by(F.to_json(F.try_variant_get("_v", "$.data", "variant")), F.col("body")).alias(as_col)
    )


def upsert_theater(area_records: DataFrame, theater_updates: DataFrame) -> DataFrame:
    """Set each day's theater data on its area record, creating the record when absent.

    A full outer join by day: the update wins wherever it exists, so applying
    the same updates again changes nothing.
    """
    joined = area_records.join(theater_updates.withColumnRenamed("data_theater", "_new"), "time", "full_outer")
    cols = [c for c in area_records.columns if c not in ("time", "data_theater")]
    theater = F.col("_new") if "data_theater" not in area_records.columns else F.coalesce("_new", "data_theater")
    return joined.select("time", *cols, theater.alias("data_theater"))


def area_records(payloads: DataFrame) -> DataFrame:
    """One record per day with the province, city and cinema rankings as JSON text."""
    province = _data_per_day(payloads, "province", "data_province")
    city = _data_per_day(payloads, "city", "data_city")
    cinema = _data_per_day(payloads, "cinema", "data_cinema")
    return province.join(city, "time", "full_outer").join(cinema, "time", "full_outer")


def theater_updates(payloads: DataFrame) -> DataFrame:
    return _data_per_day(payloads, "theater", "data_theater")


def online_sales(payloads: DataFrame, number_pages: bool = False) -> DataFrame:
    """Daily online sales rows of ranking pages: rows lacking a link or cells 2, 5, 6 are dropped.

    With ``number_pages``, a column ``page`` tells the place of the row's page among
    the day's distinct pages by their text, however they were stored.
    """
    page = ["page"] if number_pages else []
    by_text = F.dense_rank().over(Window.partitionBy("day").orderBy("body")) if number_pages else F.lit(0)
    rows = html_pass.online_table_rows(distinct_payloads(payloads, "online_list").withColumn("page", by_text))
    filled = F.col("href").isNotNull() & F.col("title").isNotNull()
    for c in ("c2", "c5", "c6"):
        filled = filled & (F.coalesce(F.length(c), F.lit(0)) > 0)
    return rows.where(filled).select(
        "day", *page, "pos", film_id_from_url(F.col("href")).alias("film_id"), F.col("title").alias("name"),
        parse_amount(F.col("c2")).alias("total_box"), F.col("c5").try_cast("int").alias("waste"),
        F.col("c6").try_cast("int").alias("man_time"),
    )


def _one_page_per(pages: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Keep one page per key: the latest day, then the longest body, then the smallest body text."""
    w = Window.partitionBy(key_name).orderBy(F.desc("day"), F.desc(F.length("body")), F.asc("body"))
    return pages.withColumn(key_name, key).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def film_details(payloads: DataFrame) -> DataFrame:
    """Director, cast, running time, genres and origin per film id from its detail page."""
    pages = distinct_payloads(payloads, "film_detail")
    film_id = F.regexp_extract("url", r"/film/([^/?#]+)$", 1)
    pages = _one_page_per(pages.where(film_id != ""), film_id, "film_id")
    items = html_pass.detail_page_items(pages).withColumn("film_id", film_id)

    def non_empty(c: Column) -> Column:
        return F.when(F.size(c) > 0, c)

    return items.select(
        "film_id",
        F.try_element_at("director_titles", F.lit(1)).alias("director"),
        non_empty(F.when(F.col("actor_texts").isNotNull(), clean_cast(F.col("actor_texts")))).alias("actors"),
        parse_duration(F.col("duration_text")).alias("duration"),
        non_empty(F.col("tag_titles")).alias("tag"),
        F.try_element_at("location_titles", F.lit(1)).alias("location"),
    )


def credit_pages(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lists, rejected)``: credit lists per url from non-redirected pages, and the redirected pages."""
    pages = payloads.where((F.col("kind") == "credits") & (F.col("status") == 200)).dropDuplicates()
    rejected = pages.where(F.col("final_url") != F.col("url")).select("day", "url", "final_url")
    usable = _one_page_per(pages.where(F.col("final_url") == F.col("url")), F.col("url"), "url")
    return html_pass.credit_page_lists(usable).drop("day"), rejected


def lifetime_box(payloads: DataFrame) -> DataFrame:
    """Lifetime gross per listing card that shows an amount."""
    cards = html_pass.listing_cards(distinct_payloads(payloads, "lifetime_list"))
    return cards.where(F.regexp_like(F.coalesce("amount", F.lit("")), F.lit("[0-9]"))).select(
        "name", amount_from_text(F.col("amount")).alias("total_box")
    )


def daily_online_sales(payloads: DataFrame, number_pages: bool = False) -> DataFrame:
    """Daily online sales with the attributes that their films' detail pages give; see :func:`online_sales` for ``number_pages``."""
    page = ["page"] if number_pages else []
    return online_sales(payloads, number_pages).join(film_details(payloads), "film_id", "left").select(
        "day", *page, "pos", "film_id", "name", "total_box", "waste", "man_time", "director", "actors", "duration", "tag", "location")


def market_day_entries(payloads: DataFrame) -> DataFrame:
    """The films of each day's market record: ``time``, ``pos`` in its list, ``market_name``, ``box_office``."""
    films = F.from_json("data_movie", "array<struct<movieName: string, boxofficeNum: string>>")
    return _data_per_day(payloads, "ranking", "data_movie").select("time", F.posexplode(films).alias("pos", "film")).select(
        "time", "pos", F.col("film.movieName").alias("market_name"), F.col("film.boxofficeNum").try_cast("bigint").alias("box_office"))


def market_day_records(payloads: DataFrame) -> DataFrame:
    """One record per day combining the ranking, summary, origin mix and genre mix responses (as JSON text)."""
    parts = {"ranking": "data_movie", "summary": "data_total", "origin_mix": "data_location", "genre_mix": "data_tag"}
    records = None
    for kind, col in parts.items():
        part = _data_per_day(payloads, kind, col)
        records = part if records is None else records.join(part, "time", "full_outer")
    return records
