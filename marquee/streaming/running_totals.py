"""Live running totals in Spark's state store.

Totals per key never expire (all-time and year-to-date revenue), so there is
no watermark and late rows always count. The aggregate runs in ``update``
mode: each micro-batch emits only the keys that received input, which are
appended to a changelog partitioned by batch id. The current totals are the
newest changelog row per key. State lives in the query's checkpoint (RocksDB
for the large actor x genre state), so a restarted query resumes its totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import empty_array, month_of, year_of
from marquee.operators import rollups
from marquee.operators.cumulative import CHINA, MAINLAND
from marquee.sources.feeds import read_film_feed
from marquee.streaming.film_job import FIRST_ROW_ORDER
from marquee.streaming.sinks import newest_per_key, replace_partitions

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def valid_stream_rows(lines: DataFrame) -> DataFrame:
    """Parsed, valid film rows of a feed stream (unparsable lines are skipped)."""
    rows, _ = read_film_feed(lines)
    return rollups.valid_sales(rows).withColumn("month", month_of("time"))


def _sums(prefix: str = "") -> list:
    return [F.sum("total_box").alias(f"total_{prefix}box"), F.sum("online_box").alias(f"online_{prefix}box")]


def film_totals(valid: DataFrame) -> DataFrame:
    """All-time revenue per film and the newest month it earned in."""
    return valid.groupBy("movie_name").agg(F.max("month").alias("month"), *_sums())


def actor_year_totals(valid: DataFrame) -> DataFrame:
    """Year-to-date revenue per actor from rows whose own origin is mainland China."""
    rows = valid.where(F.col("location") == MAINLAND).withColumn("actor", F.explode(F.coalesce("actors", empty_array())))
    return rows.groupBy("actor", year_of("time").alias("year")).agg(
        F.max("month").alias("month"), F.sum("total_box").alias("total_year_box"),
        F.sum("online_box").alias("online_year_box"),
    )


def director_genre_totals(valid: DataFrame) -> DataFrame:
    """Revenue to date per director and genre, rows whose origin mentions China."""
    rows = valid.where(F.col("location").contains(CHINA) & (F.length("director") > 0))
    rows = rows.withColumn("genre", F.explode(F.coalesce("type", empty_array())))
    return rows.groupBy("director", F.col("genre").alias("type")).agg(F.max("month").alias("month"), *_sums())


def actor_genre_totals(valid: DataFrame) -> DataFrame:
    """Revenue to date per actor and genre pair, rows whose origin mentions China."""
    rows = valid.where(F.col("location").contains(CHINA))
    rows = rows.withColumn("actor", F.explode(F.coalesce("actors", empty_array()))).withColumn(
        "genre", F.explode(F.coalesce("type", empty_array()))
    )
    return rows.groupBy("actor", F.col("genre").alias("type")).agg(F.max("month").alias("month"), *_sums())


def film_month_totals(valid: DataFrame) -> DataFrame:
    """Monthly revenue per film with the first row's attributes (by day, arrival, file, line, position)."""
    key = F.struct(*[F.col(c) for c in FIRST_ROW_ORDER])
    attrs = F.struct(
        F.col("location").alias("location"),
        F.coalesce("actors", empty_array()).alias("actors"),
        F.coalesce("type", empty_array()).alias("type"),
        F.coalesce("director", F.lit("")).alias("director"),
    )
    return valid.groupBy("movie_name", "month").agg(*_sums(), F.min_by(attrs, key).alias("attrs")).select(
        "movie_name", "month", "total_box", "online_box", "attrs.*"
    )


TOTALS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "film_totals": (film_totals, ["movie_name"]),
    "actor_year_totals": (actor_year_totals, ["actor", "year"]),
    "director_genre_totals": (director_genre_totals, ["director", "type"]),
    "actor_genre_totals": (actor_genre_totals, ["actor", "type"]),
    "film_box_per_month": (film_month_totals, ["movie_name", "month"]),
}


class ChangelogWriter:
    """``foreachBatch`` handler appending a batch's changed keys to a changelog, idempotently."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.withColumn("batch_id", F.lit(batch_id)), self.path, ["batch_id"])


def run_running_totals(lines: DataFrame, name: str, out: str, checkpoint: str, available_now: bool = True):
    """Start the running-total query ``name`` (a key of ``TOTALS``) writing ``<out>/<name>`` as a changelog."""
    spark: SparkSession = lines.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    build, _ = TOTALS[name]
    totals = build(valid_stream_rows(lines))
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(ChangelogWriter(f"{out.rstrip('/')}/{name}"))
        .option("checkpointLocation", checkpoint)
    )
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()
    if available_now:
        query.awaitTermination()
    return query


def current_totals(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The current totals of a running-total query: the newest changelog row per key."""
    _, keys = TOTALS[name]
    return newest_per_key(spark.read.parquet(f"{out.rstrip('/')}/{name}"), keys)
