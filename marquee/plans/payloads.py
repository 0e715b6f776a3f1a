"""Jobs over stored web payloads: the parsing halves of the crawlers, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.titles import load_rules
from marquee.operators import catalog, extract, reconcile
from marquee.session import scratch_path
from marquee.sources.tables import read_table, write_table


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_payloads")


def parse_daily_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the stored daily market rankings."""
    return extract.parse_daily_ranking(_payloads(spark, root))


def unwrap_responses(spark: SparkSession, root: str) -> DataFrame:
    """The data part of successful stored API responses."""
    return extract.unwrap_responses(_payloads(spark, root))


def extract_online_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily online sales rows read from stored ranking pages."""
    return extract.online_sales(_payloads(spark, root))


def extract_film_details(spark: SparkSession, root: str) -> DataFrame:
    """Film attributes read from stored detail pages."""
    return extract.film_details(_payloads(spark, root))


def extract_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credit lists of catalogue pages; redirected pages are written to a rejects table."""
    lists, rejected = extract.credit_pages(_payloads(spark, root))
    write_table(rejected, f"{scratch_path(spark, 'credit-rejects')}/rejected")
    return lists.select("url", "directors", "editors", "casts", "types")


def extract_lifetime_box(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime gross per film from stored listing pages."""
    return extract.lifetime_box(_payloads(spark, root))


def online_sales_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Daily online sales with film attributes; each distinct detail page is parsed once. Writes the snapshots."""
    daily = extract.daily_online_sales(_payloads(spark, root))
    out = f"{scratch_path(spark, 'online-sales')}/online_day_rows"
    write_table(daily, out)
    return spark.read.parquet(out)


def write_film_facts(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """From stored web pages and ranking responses to reconciled daily film facts.

    Pages are parsed once into the daily online sales, which meet the day's market
    record by title. Writes the sales, the facts, the entries without a match and
    the counts of both; returns the paths. The order in which payloads were stored
    makes no difference.
    """
    payloads = _payloads(spark, root)
    aliases, stops = load_rules(read_table(spark, root, "title_rules"))
    paths = {name: f"{out}/{name}" for name in ("online_sales", "film_daily", "unmatched", "match_summary")}
    write_table(extract.daily_online_sales(payloads, number_pages=True), paths["online_sales"])
    online = reconcile.sales_entries(spark.read.parquet(paths["online_sales"]))
    online = reconcile.with_title_key(online, "name", aliases, stops, "movie_name")
    market = reconcile.with_title_key(extract.market_day_entries(payloads), "market_name", aliases, stops, "market_aliased")
    write_table(market.where("title_key != ''").withColumn("snap_id", F.lit(0)), f"{out}/market")
    market = spark.read.parquet(f"{out}/market")
    write_table(reconcile.reconcile_keyed(online, market, order_cols=("time", "page", "pos"), pass_nulls=True), paths["film_daily"])
    write_table(reconcile.unmatched_keyed(online, market), paths["unmatched"])
    write_table(reconcile.match_summary(reconcile.match_flags_keyed(online, market)), paths["match_summary"])
    return paths


def payloads_to_film_facts(spark: SparkSession, root: str) -> DataFrame:
    """Daily film facts straight from the raw crawl."""
    return spark.read.parquet(write_film_facts(spark, root, scratch_path(spark, "film-facts"))["film_daily"])


def area_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Daily province revenue facts from stored province responses; writes them as area rows."""
    out = f"{scratch_path(spark, 'area-extraction')}/area_daily"
    write_table(extract.area_daily_from_responses(_payloads(spark, root)), out)
    return spark.read.parquet(out)


def upsert_theater(spark: SparkSession, root: str) -> DataFrame:
    """Area records per day with the theater ranking set on them, stored by day."""
    payloads = _payloads(spark, root)
    out = f"{scratch_path(spark, 'area-records')}/area_day"
    write_table(extract.area_records(payloads), out)
    updated = extract.upsert_theater(spark.read.parquet(out), extract.theater_updates(payloads))
    # The record table is read by this very job, so its new content is complete before it replaces the old.
    write_table(updated, f"{out}_next")
    write_table(spark.read.parquet(f"{out}_next"), out)
    return spark.read.parquet(out).select("time", "data_province", "data_city", "data_cinema", "data_theater")


def catalog_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Store each catalogue url once and upgrade its credit lists from fetched, non-redirected pages."""
    stored = catalog.insert_new(None, read_table(spark, root, "movie_catalog"))
    lists, _ = extract.credit_pages(_payloads(spark, root))
    merged = catalog.merge_credits(stored, lists)
    out = f"{scratch_path(spark, 'catalog')}/movie_catalog"
    write_table(merged, out)
    return spark.read.parquet(out)


def crawl_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days without a usable response, per kind of response, with how often each was tried."""
    return extract.crawl_gaps(_payloads(spark, root), "2011-01-01", "2019-10-18")


def market_day_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per day with the ranking, summary, origin mix and genre mix responses' data."""
    return extract.market_day_records(_payloads(spark, root))
