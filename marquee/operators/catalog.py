"""The crawled film catalogue: inserts, enrichment queue, credit counts and pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("directors", "casts", "editors", "types")


def first_per_key(df: DataFrame, key: str = "url", order: str = "seq") -> DataFrame:
    """The row with the smallest ``order`` per ``key``.

    The ``row_number() == 1`` filter runs as a partial top-1 before the shuffle
    (``WindowGroupLimit``), so repeated keys are thinned map-side.
    """
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def insert_new(existing: DataFrame | None, incoming: DataFrame, key: str = "url", order: str = "seq") -> DataFrame:
    """Stored rows after inserting incoming rows whose key is not stored yet.

    Within one batch only the first row per key (by ``order``) is inserted, so
    re-running with the same rows inserts nothing new.
    """
    fresh = first_per_key(incoming, key, order)
    if existing is None:
        return fresh
    return existing.unionByName(fresh.join(existing.select(key), key, "left_anti"))


def pending_enrichment(catalog: DataFrame, payloads: DataFrame) -> DataFrame:
    """Rated catalogue films whose credit page has not been fetched successfully yet."""
    done = fetched_credit_pages(payloads).select("url").distinct()
    base = first_per_key(catalog).where((F.col("rate") != "") & (F.col("url") != ""))
    return base.join(done, "url", "left_anti").select("url", "title", "rate", "directors", "casts")


def fetched_credit_pages(payloads: DataFrame) -> DataFrame:
    """Credit pages fetched successfully and not redirected elsewhere."""
    return payloads.where(
        (F.col("kind") == "credits") & (F.col("status") == 200) & (F.col("final_url") == F.col("url"))
    )


def complete_entries(catalog: DataFrame) -> DataFrame:
    """First row per url whose four credit lists are all non-empty."""
    cond = None
    for role in ROLES:
        c = F.coalesce(F.size(role), F.lit(-1)) > 0
        cond = c if cond is None else cond & c
    return first_per_key(catalog).where(cond)


def _tag_with(role: str):
    def tag(item, pos):
        return F.struct(F.lit(role).alias("role"), pos.alias("pos"), item.alias("item"))

    return tag


def credit_items(entries: DataFrame) -> DataFrame:
    """One row per (url, role, position, item) of the entries' credit lists."""
    per_role = [F.transform(role, _tag_with(role)) for role in ROLES]
    return entries.select("url", F.inline(F.concat(*per_role)))


def credit_frequencies(entries: DataFrame, min_count: int = 4) -> DataFrame:
    """Occurrences per (role, item) over complete entries; ``frequent`` when at least ``min_count``."""
    counts = credit_items(entries).groupBy("role", "item").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("frequent", F.col("n") >= min_count)


def _is_role(role: str):
    def check(x):
        return x["role"] == role

    return check


def prune_rare_credits(entries: DataFrame, min_count: int = 4) -> DataFrame:
    """Keep, in order, only items of each list seen at least ``min_count`` times in their role.

    Items are exploded, semi-joined with the frequent (role, item) pairs and
    regrouped per url; an entry left with an empty list is dropped. Counts are
    computed once, before pruning.
    """
    items = credit_items(entries)
    frequent = credit_frequencies(entries, min_count).where("frequent").select("role", "item")
    kept = items.join(frequent, ["role", "item"], "left_semi")
    regrouped = kept.groupBy("url").agg(
        F.array_sort(F.collect_list(F.struct("role", "pos", "item"))).alias("_items")
    )
    lists = [F.transform(F.filter("_items", _is_role(role)), lambda x: x["item"]).alias(role) for role in ROLES]
    pruned = regrouped.select("url", *lists)
    cond = None
    for role in ROLES:
        c = F.size(role) > 0
        cond = c if cond is None else cond & c
    return entries.select("url", "title", "rate").join(pruned.where(cond), "url").select(
        "url", "title", "rate", *ROLES
    )


def merge_credits(base: DataFrame, pages: DataFrame) -> DataFrame:
    """Replace each stored credit list by the fetched one when that is strictly longer."""
    joined = base.join(pages.select("url", *[F.col(r).alias(f"_new_{r}") for r in ROLES]), "url", "left")
    merged = [
        F.when(F.coalesce(F.size(f"_new_{r}"), F.lit(-1)) > F.coalesce(F.size(r), F.lit(0)), F.col(f"_new_{r}"))
        .otherwise(F.col(r))
        .alias(r)
        for r in ROLES
    ]
    return joined.select("url", "title", "rate", *merged)


def attach_rating(earning_titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rating of the first catalogue row with exactly the film's title; null when none or not numeric."""
    first = first_per_key(catalog.select("title", "rate", "seq"), key="title").select(
        F.col("title").alias("movie_name"), F.trim("rate").try_cast("double").alias("rate"), F.lit(True).alias("_hit")
    )
    return earning_titles.join(first, "movie_name", "left").select(
        "movie_name", "rate", F.coalesce("_hit", F.lit(False)).alias("in_catalog")
    )


def project_catalog(catalog_rows: DataFrame) -> DataFrame:
    """The catalogue columns kept for listings: title, directors, casts, rate and url."""
    return catalog_rows.select("title", "directors", "casts", "rate", "url")
