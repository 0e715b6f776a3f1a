"""The film feed stream: nine monthly film tables kept current from delivered feed files.

The stream itself is stateless. For each micro-batch the job

1. parses the batch's feed lines, writing unparsable lines to ``quarantine``;
2. writes the batch's film-month partial sums (with the ordering key of each
   film-month's first row) to a log partitioned by year and batch;
3. re-aggregates the log for the years the batch touched and replaces those
   years in the monthly tables (film, market, genre, origin, top three);
4. restates the running-total tables from the earliest touched year onward,
   so a late file corrects every later cumulative row.

Tables are partitioned by year rather than month: a delivery normally
touches one or two months, and restating their whole year costs little,
while a backfill of many months commits a handful of partitions instead of
hundreds. Each step replaces whole years, also those left without rows, so a retried batch is
idempotent, and the file source's checkpoint lets a stopped job resume where
it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import empty_array, month_of, year_of
from marquee.operators import cumulative, rollups
from marquee.sources.feeds import FILM_FIELDS, parse_lines, split_feed_lines
from marquee.streaming.sinks import replace_partitions, restate_partitions

# Order of "first row": event day, then arrival, file, line and position in the line.
FIRST_ROW_ORDER = ("time", "arrived", "file", "line", "pos")

MONTHLY_TABLES = ("film_box_per_month", "total_box", "type_box", "location_box", "box_top3_per_month")
CUMULATIVE_TABLES = ("film_box", "actor_box", "uptonow_box_per_director_per_type", "uptonow_box_per_actor_per_type")


def _attrs() -> F.Column:
    return F.struct(
        F.col("location").alias("location"),
        F.coalesce("actors", empty_array()).alias("actors"),
        F.coalesce("type", empty_array()).alias("type"),
        F.coalesce("director", F.lit("")).alias("director"),
    )


def film_month_partials(valid: DataFrame) -> DataFrame:
    """Per (film, month): sums, the first row's ordering key and its attributes."""
    key = F.struct(*[F.col(c) for c in FIRST_ROW_ORDER])
    return valid.withColumn("month", month_of("time")).groupBy("movie_name", "month").agg(
        F.sum("total_box").alias("total_box"),
        F.sum("online_box").alias("online_box"),
        F.min(key).alias("first_key"),
        F.min_by(_attrs(), key).alias("attrs"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Film-months from partial sums of any number of batches."""
    return partials.groupBy("movie_name", "month").agg(
        F.sum("total_box").alias("total_box"),
        F.sum("online_box").alias("online_box"),
        F.min_by("attrs", "first_key").alias("attrs"),
    ).select("movie_name", "month", "total_box", "online_box", "attrs.*")


PARTITION = "year"


def with_year(df: DataFrame) -> DataFrame:
    """Add the partition column: the year of ``month``."""
    return df.withColumn(PARTITION, year_of("month"))


def touched_years(partials: DataFrame) -> list:
    """Years present in a batch (a handful: the calendar years the batch spans); null sorts last."""
    years = [r[PARTITION] for r in partials.select(PARTITION).distinct().collect()]
    return sorted(years, key=lambda y: (y is None, y or ""))


def year_filter(years: list, since: bool = False) -> F.Column:
    """Rows of the given years, or with ``since`` of the earliest of them and every later year."""
    col = F.col(PARTITION)
    dated = [y for y in years if y is not None]
    cond = (col >= dated[0]) if since and dated else col.isin(dated)
    return cond | col.isNull() if None in years else cond


class FilmBatchWriter:
    """``foreachBatch`` handler writing the film tables below ``out``."""

    def __init__(self, out: str):
        self.out = out.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.out}/{table}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = parse_lines(batch).persist()
        try:
            self._process(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        rows, quarantine = split_feed_lines(batch, FILM_FIELDS, batch)
        replace_partitions(quarantine.withColumn("batch_id", F.lit(batch_id)), self.path("quarantine"), ["batch_id"])
        partials = with_year(film_month_partials(rollups.valid_sales(rows))).withColumn("batch_id", F.lit(batch_id))
        replace_partitions(partials, self.path("_film_month_log"), [PARTITION, "batch_id"])
        # The months just written tell the years; asking ``partials`` again would sum up the whole batch once more.
        logged = spark.read.schema(partials.schema).parquet(self.path("_film_month_log"))
        years = touched_years(with_year(logged.where(F.col("batch_id") == batch_id)))
        if not years:
            return
        log = spark.read.parquet(self.path("_film_month_log")).where(year_filter(years))
        touched = year_filter(years)
        restate_partitions(with_year(merge_partials(log)), self.path("film_box_per_month"), PARTITION, touched)
        film_months = spark.read.parquet(self.path("film_box_per_month")).where(touched).drop(PARTITION)
        monthly = {
            "total_box": rollups.market_month(film_months),
            "type_box": rollups.genre_month(film_months),
            "location_box": rollups.origin_share(film_months),
            "box_top3_per_month": rollups.top_three_concentration(film_months),
        }
        for table, df in monthly.items():
            restate_partitions(with_year(df), self.path(table), PARTITION, touched)
        history = spark.read.parquet(self.path("film_box_per_month")).drop(PARTITION)
        restated = {
            "film_box": cumulative.film_cumulative(history),
            "actor_box": cumulative.actor_year_to_date(history),
            "uptonow_box_per_director_per_type": cumulative.director_genre_cumulative(history),
            "uptonow_box_per_actor_per_type": cumulative.actor_genre_cumulative(history),
        }
        for table, df in restated.items():
            later = year_filter(years, since=True)
            restate_partitions(with_year(df).where(later), self.path(table), PARTITION, later)


def run_film_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None):
    """Start the film job on a stream of feed records; with ``available_now`` wait until it has read everything."""
    writer = lines.writeStream.foreachBatch(FilmBatchWriter(out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 second")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_film_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The job's result tables."""
    return {t: spark.read.parquet(f"{out.rstrip('/')}/{t}") for t in MONTHLY_TABLES + CUMULATIVE_TABLES}
