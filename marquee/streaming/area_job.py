"""The province feed stream: monthly revenue per province kept current from delivered feed files.

Objects without a day or province cannot be placed and are quarantined with
unparsable lines. Like the film job, each micro-batch logs partial sums per
(province, month) and replaces the touched years of ``area_box``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import month_of
from marquee.sources.feeds import read_area_feed
from marquee.streaming.film_job import PARTITION, touched_years, with_year, year_filter
from marquee.streaming.sinks import replace_partitions, restate_partitions

FIRST_ROW_ORDER = ("time", "arrived", "file", "line", "pos")


class AreaBatchWriter:
    """``foreachBatch`` handler writing ``area_box`` below ``out``."""

    def __init__(self, out: str):
        self.out = out.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows, bad_lines = read_area_feed(batch)
        placeable = F.col("time").isNotNull() & F.col("province").isNotNull()
        bad_objects = rows.where(~placeable).select(
            "file", "line", "arrived", F.to_json(F.struct("pos", "time", "province_id", "province", "box")).alias("value")
        )
        quarantine = bad_lines.unionByName(bad_objects).withColumn("batch_id", F.lit(batch_id))
        replace_partitions(quarantine, f"{self.out}/quarantine", ["batch_id"])
        key = F.struct(*[F.col(c) for c in FIRST_ROW_ORDER])
        partials = (
            rows.where(placeable).withColumn("month", month_of("time"))
            .groupBy("province", "month")
            .agg(
                F.sum(F.coalesce("box", F.lit(0).cast("bigint"))).alias("total_month_box"),
                F.min(key).alias("first_key"),
                F.min_by("province_id", key).alias("province_id"),
            )
            .transform(with_year)
            .withColumn("batch_id", F.lit(batch_id))
        )
        replace_partitions(partials, f"{self.out}/_area_log", [PARTITION, "batch_id"])
        years = touched_years(partials)
        if not years:
            return
        log = spark.read.parquet(f"{self.out}/_area_log").where(year_filter(years))
        area_box = log.groupBy("province", "month").agg(
            F.min_by("province_id", "first_key").alias("province_id"),
            F.sum("total_month_box").alias("total_month_box"),
        ).select("province", "month", F.coalesce("province_id", F.lit(0)).alias("province_id"), "total_month_box")
        restate_partitions(with_year(area_box), f"{self.out}/area_box", PARTITION, year_filter(years))


def run_area_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start the province job; with ``available_now`` wait until it has read everything."""
    writer = lines.writeStream.foreachBatch(AreaBatchWriter(out)).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()
    if available_now:
        query.awaitTermination()
    return query
