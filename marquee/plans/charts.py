"""Jobs behind the dashboard: the frames of its animated charts and all the answers it serves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import charts, rollups
from marquee.session import scratch_path
from marquee.sources.tables import read_table, write_documents, write_table


def _stored_film_months(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The film-month table, written once, so that everything built on it scans the daily facts only once."""
    write_table(rollups.film_month(rollups.valid_sales(read_table(spark, root, "film_daily"))), f"{out}/film_month")
    return spark.read.parquet(f"{out}/film_month")


def chart_frames(spark: SparkSession, root: str) -> DataFrame:
    """The leading films and actors as they stood after each month."""
    return charts.chart_frames(_stored_film_months(spark, root, scratch_path(spark, "chart-frames")))


def write_dashboard_answers(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Compute all dashboard answers and write each as JSON lines below ``out/answers/chart=<its name>``, in served order."""
    provinces = rollups.province_month(read_table(spark, root, "area_daily"))
    answers = charts.dashboard_answers(_stored_film_months(spark, root, out), provinces)
    write_documents(answers, f"{out}/answers", partition_by=["chart"])
    return answers


def dashboard_answers(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the eight answers that the dashboard serves, with its place in its answer."""
    return write_dashboard_answers(spark, root, scratch_path(spark, "dashboard"))
