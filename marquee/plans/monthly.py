"""Monthly film and province tables, running totals and dashboard reports, read from stored daily facts.

Each function takes a session and the folder holding the stored tables and
returns the result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import cumulative, reports, rollups
from marquee.sources.tables import read_table


def _film_months(spark: SparkSession, root: str) -> DataFrame:
    return rollups.film_month(rollups.valid_sales(read_table(spark, root, "film_daily")))


def valid_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily film rows fit for revenue rollups."""
    return rollups.valid_sales(read_table(spark, root, "film_daily"))


def film_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per film with the film's carried attributes."""
    return _film_months(spark, root)


def market_month(spark: SparkSession, root: str) -> DataFrame:
    """Total and online market revenue per month."""
    return rollups.market_month(_film_months(spark, root))


def genre_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per genre and month."""
    return rollups.genre_month(_film_months(spark, root))


def origin_share(spark: SparkSession, root: str) -> DataFrame:
    """Each origin's share of monthly revenue."""
    return rollups.origin_share(_film_months(spark, root))


def province_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per province and month."""
    return rollups.province_month(read_table(spark, root, "area_daily"))


def top_three_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Top-three film concentration per month."""
    return rollups.top_three_concentration(_film_months(spark, root))


def film_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Each film's revenue to date, month by month."""
    return cumulative.film_cumulative(_film_months(spark, root))


def actor_year_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date mainland revenue per actor."""
    return cumulative.actor_year_to_date(_film_months(spark, root))


def director_genre_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Revenue to date per director and genre."""
    return cumulative.director_genre_cumulative(_film_months(spark, root))


def actor_genre_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Revenue to date per actor and genre."""
    return cumulative.actor_genre_cumulative(_film_months(spark, root))


def latest_film_totals(spark: SparkSession, root: str) -> DataFrame:
    """Film leaderboard source: newest revenue to date per film."""
    return reports.latest_film_totals(_film_months(spark, root))


def latest_director_genre(spark: SparkSession, root: str) -> DataFrame:
    """Newest revenue to date per director and genre."""
    return reports.latest_director_genre(_film_months(spark, root))


def latest_actor_genre(spark: SparkSession, root: str) -> DataFrame:
    """Newest revenue to date per actor and genre."""
    return reports.latest_actor_genre(_film_months(spark, root))


def latest_genre_month(spark: SparkSession, root: str) -> DataFrame:
    """Each genre's revenue in its newest month."""
    return reports.latest_genre_month(rollups.genre_month(_film_months(spark, root)))


def latest_actor_year(spark: SparkSession, root: str) -> DataFrame:
    """Newest year-to-date mainland revenue per actor and year."""
    return reports.latest_actor_year(_film_months(spark, root))


def top_films(spark: SparkSession, root: str) -> DataFrame:
    """The twenty biggest films to date."""
    return reports.top_films(_film_months(spark, root))


def top_actors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty biggest actors by year-to-date revenue, active in the newest month."""
    return reports.top_actors(cumulative.actor_year_to_date(_film_months(spark, root)))


def latest_provinces(spark: SparkSession, root: str) -> DataFrame:
    """Province revenue rows of the newest month."""
    return reports.latest_provinces(rollups.province_month(read_table(spark, root, "area_daily")))


def top_genres(spark: SparkSession, root: str) -> DataFrame:
    """The twenty biggest genres of the newest month."""
    return reports.top_genres(rollups.genre_month(_film_months(spark, root)))


def person_genre_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Chosen actors x chosen genres cells of revenue to date."""
    return reports.person_genre_matrix(reports.latest_actor_genre(_film_months(spark, root)))


def director_genre_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Chosen directors x chosen genres cells of revenue to date."""
    cells = reports.latest_director_genre(_film_months(spark, root))
    return reports.person_genre_matrix(cells, person="director", index="director_index")


def province_map_legend(spark: SparkSession, root: str) -> DataFrame:
    """Title and colour-scale labels of the province map."""
    return reports.province_map_legend(rollups.province_month(read_table(spark, root, "area_daily")))


def online_share_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Online share, off-season against holiday months."""
    return reports.online_share_by_season(rollups.market_month(_film_months(spark, root)))


def origin_share_gap(spark: SparkSession, root: str) -> DataFrame:
    """Mainland minus US share, holiday against off-season months."""
    return reports.origin_share_gap(rollups.origin_share(_film_months(spark, root)), spark)


def genre_series(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled monthly series of seven genres."""
    return reports.genre_series(rollups.genre_month(_film_months(spark, root)))


def origin_series(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled monthly shares of five origins over 2017."""
    return reports.origin_series(rollups.origin_share(_film_months(spark, root)))


def genre_grid(spark: SparkSession, root: str) -> DataFrame:
    """Dense month x genre revenue grid."""
    return reports.genre_grid(rollups.genre_month(_film_months(spark, root)))


def province_map(spark: SparkSession, root: str) -> DataFrame:
    """Newest month's revenue per display region."""
    months = rollups.province_month(read_table(spark, root, "area_daily"))
    return reports.province_map(months, read_table(spark, root, "province_regions"))
