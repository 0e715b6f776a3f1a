"""Jobs that turn the two crawled ranking feeds into daily film facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.titles import load_rules
from marquee.operators import reconcile, rollups
from marquee.session import scratch_path
from marquee.sources.tables import read_table, write_table


def _inputs(spark: SparkSession, root: str):
    aliases, stops = load_rules(read_table(spark, root, "title_rules"))
    return read_table(spark, root, "online_day"), read_table(spark, root, "market_day"), aliases, stops


def conform_sales(spark: SparkSession, root: str) -> DataFrame:
    """Online snapshots flattened to one row per listed film."""
    return reconcile.conform_sales(read_table(spark, root, "online_day"))


def cumulative_to_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily online amounts of each aliased title from its cumulative values."""
    online, _, aliases, _ = _inputs(spark, root)
    obs = reconcile.online_entries(online).select(
        "snap_id", "pos", "snap_day",
        reconcile.apply_aliases(F.col("e.name"), aliases).alias("movie_name"),
        F.col("e.total_box").alias("cumulative_box"),
    )
    out = reconcile.cumulative_to_daily(obs)
    return out.select("snap_id", F.col("pos").cast("int").alias("pos"), "movie_name", "cumulative_box", "online_box")


def title_keys(spark: SparkSession, root: str) -> DataFrame:
    """Aliased form and matching key of every title seen in either feed."""
    online, market, aliases, stops = _inputs(spark, root)
    return reconcile.title_keys(online, market, aliases, stops)


def unmatched_titles(spark: SparkSession, root: str) -> DataFrame:
    """Online entries without a same-day market match."""
    return reconcile.unmatched_titles(*_inputs(spark, root))


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    """Processed, missed and matched counts of the reconciliation."""
    return reconcile.match_summary(reconcile.match_flags(*_inputs(spark, root)))


def market_counts(spark: SparkSession, root: str) -> DataFrame:
    """Market ranking text counts as integers."""
    return reconcile.market_counts(read_table(spark, root, "market_day"))


def run_reconciliation(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Reconcile the feeds and write the daily facts, the unmatched entries and the counts.

    Outputs replace earlier ones, so a rerun leaves the same tables. Returns
    the written table paths.
    """
    online, market = reconcile.keyed_feeds(*_inputs(spark, root))
    # The three outputs share the keyed feeds; apply the title rules once and keep the result for the job.
    online, market = online.persist(), market.persist()
    try:
        paths = {name: f"{out}/{name}" for name in ("film_daily", "unmatched", "match_summary")}
        write_table(reconcile.reconcile_keyed(online, market), paths["film_daily"])
        write_table(reconcile.unmatched_keyed(online, market), paths["unmatched"])
        write_table(reconcile.match_summary(reconcile.match_flags_keyed(online, market)), paths["match_summary"])
    finally:
        online.unpersist()
        market.unpersist()
    return paths


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Daily film facts reconciled from the two feeds, as written by the reconciliation job."""
    paths = run_reconciliation(spark, root, scratch_path(spark, "reconciliation"))
    return spark.read.parquet(paths["film_daily"])


def reconciled_market_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly market totals of the reconciled daily facts; writes both tables."""
    out = scratch_path(spark, "reconciled-market")
    paths = run_reconciliation(spark, root, out)
    facts = spark.read.parquet(paths["film_daily"])
    monthly = rollups.market_month(rollups.film_month(rollups.valid_sales(facts), order_cols=("time",)))
    write_table(monthly, f"{out}/total_box")
    return spark.read.parquet(f"{out}/total_box")
