"""Catalogue and feature jobs: one row per film or catalogue url, read from the stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import symmetric_accuracy
from marquee.operators import catalog, features
from marquee.session import scratch_path
from marquee.sources.tables import read_table, write_table


@dataclass
class FilmFrame:
    """The film-level tables every feature job starts from."""

    earning: DataFrame
    films: DataFrame  # movie_name, box, first_seq, actors, types, director, features, film_index, is_train, split
    vocabulary: DataFrame
    width: F.Column


def film_frame(spark: SparkSession, root: str) -> FilmFrame:
    earning = features.earning_rows(read_table(spark, root, "film_daily"))
    vocabulary = features.credit_vocabulary(earning)
    with_features = features.film_features(features.films(earning), vocabulary)
    # Every feature job reads the film table several times; write it once to the shared folder.
    split = features.ordered_split(with_features).checkpoint()
    width = vocabulary.select(F.count(F.lit(1))).scalar()
    return FilmFrame(earning, split, vocabulary, width)


def _ratings(spark: SparkSession, root: str, frame: FilmFrame) -> DataFrame:
    return catalog.attach_rating(frame.films.select("movie_name"), read_table(spark, root, "movie_catalog"))


def insert_new_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows stored once per url, the first by seq."""
    return catalog.insert_new(None, read_table(spark, root, "movie_catalog"))


def catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    """The short listing of every crawled film, written as a table of its own."""
    out = f"{scratch_path(spark, 'catalog-listing')}/listing"
    write_table(catalog.project_catalog(read_table(spark, root, "movie_catalog")), out)
    return spark.read.parquet(out)


def pending_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Rated catalogue films still waiting for their credit page."""
    return catalog.pending_enrichment(read_table(spark, root, "movie_catalog"), read_table(spark, root, "web_payloads"))


def credit_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each person and genre per role in complete catalogue entries."""
    return catalog.credit_frequencies(catalog.complete_entries(read_table(spark, root, "movie_catalog")))


def prune_rare_credits(spark: SparkSession, root: str) -> DataFrame:
    """Complete catalogue entries shrunk to frequent people and genres."""
    return catalog.prune_rare_credits(catalog.complete_entries(read_table(spark, root, "movie_catalog")))


def attach_rating(spark: SparkSession, root: str) -> DataFrame:
    """Each earning film's catalogue rating by exact title."""
    earning = features.earning_rows(read_table(spark, root, "film_daily"))
    return catalog.attach_rating(earning.select("movie_name").distinct(), read_table(spark, root, "movie_catalog"))


def film_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime revenue, first credits and dated history per earning film."""
    return features.film_profile(features.earning_rows(read_table(spark, root, "film_daily")))


def credit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Numbered credit tokens of all earning rows."""
    return features.credit_vocabulary(features.earning_rows(read_table(spark, root, "film_daily")))


def film_features(spark: SparkSession, root: str) -> DataFrame:
    """Multi-hot credit indices per film and the vocabulary width."""
    f = film_frame(spark, root)
    return f.films.select("movie_name", "features", F.lit(f.width).cast("int").alias("width"))


def ordered_split(spark: SparkSession, root: str) -> DataFrame:
    """Training and test films by first appearance."""
    return film_frame(spark, root).films.select("movie_name", "film_index", "is_train")


def rating_rows(spark: SparkSession, root: str, frame: FilmFrame | None = None) -> DataFrame:
    f = frame or film_frame(spark, root)
    rated = f.films.where(F.size("features") > 0).join(_ratings(spark, root, f), "movie_name").where(
        F.col("rate").isNotNull()
    )
    return rated.select("movie_name", "split", F.col("rate").alias("label"), "features", "first_seq", "types")


def rating_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Rated films with features, labelled by rating, per split."""
    return rating_rows(spark, root).select("movie_name", "split", "label", "features")


def cluster_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Films with features labelled by their row number within their split."""
    f = film_frame(spark, root)
    rows = f.films.where(F.size("features") > 0).select("movie_name", "split", "first_seq", "features")
    from marquee.operators.ordinals import global_ordinal

    numbered = global_ordinal(rows, ["first_seq"], "label", group_col="split")
    return numbered.select("movie_name", "split", "label", "features")


def _competition(spark: SparkSession, root: str, frame: FilmFrame) -> DataFrame:
    clusters = features.standin_clusters(frame.films)
    return features.competition_features(frame.earning, frame.films, clusters)


def competition_features(spark: SparkSession, root: str) -> DataFrame:
    """Share against clustered rivals and rival counts per cluster, with stand-in clusters."""
    return _competition(spark, root, film_frame(spark, root))


def share_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Sparse market-share regression rows."""
    f = film_frame(spark, root)
    return features.share_training_rows(_competition(spark, root, f), f.films, f.width)


def _rated_competition(spark: SparkSession, root: str) -> DataFrame:
    f = film_frame(spark, root)
    comp = _competition(spark, root, f)
    rated = _ratings(spark, root, f).where(F.col("rate").isNotNull()).select("movie_name", "rate")
    return comp.join(f.films.select("movie_name", "features"), "movie_name").where(F.size("features") > 0).join(
        rated, "movie_name"
    )


def share_benchmark_set(spark: SparkSession, root: str) -> DataFrame:
    """Rated films' share labels with credit features only."""
    rows = _rated_competition(spark, root)
    return rows.select("movie_name", "split", features.share_label(F.col("box_percent")).alias("label"), "features")


def mean_share_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Mean share percent of rated test films with features."""
    test = _rated_competition(spark, root).where(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.count(F.lit(1)) == F.count("box_percent"), F.avg(F.lit(100.0) * F.col("box_percent"))).alias(
            "mean_share"
        ),
    )


def attach_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster ids attached by film identity (stand-in predictions for films with features)."""
    f = film_frame(spark, root)
    predictions = f.films.where(F.size("features") > 0).select(
        "movie_name", F.pmod("first_seq", F.lit(features.N_CLUSTERS)).cast("int").alias("cluster")
    )
    return f.films.select("movie_name").join(predictions, "movie_name", "left")


def rating_lines(rows: DataFrame) -> DataFrame:
    return rows.select("split", "movie_name", "first_seq", features.libsvm_line(F.col("label"), F.col("features")).alias("line"))


def write_rating_libsvm(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write one LIBSVM text folder per split, lines in first-appearance order, plus the feature width."""
    f = film_frame(spark, root)
    lines = rating_lines(rating_rows(spark, root, f))
    for split in ("train", "test"):
        (lines.where(F.col("split") == split).orderBy("first_seq").select("line")
         .write.mode("overwrite").text(f"{out}/{split}"))
    spark.range(1).select(F.lit(f.width).alias("num_features")).write.mode("overwrite").json(f"{out}/_width")
    return lines.select("split", "movie_name", "line")


def rating_libsvm_export(spark: SparkSession, root: str) -> DataFrame:
    """LIBSVM lines of the rating sets, written per split and returned."""
    return write_rating_libsvm(spark, root, scratch_path(spark, "rating-libsvm"))


def prediction_report(spark: SparkSession, root: str) -> DataFrame:
    """Films ranked by how close a stand-in predicted rating came to the real one, as report lines.

    The stand-in prediction is the mean training rating of films sharing the
    film's first genre, else of all training films.
    """
    rows = rating_rows(spark, root).withColumn("genre", F.try_element_at("types", F.lit(1)))
    train = rows.where(F.col("split") == "train")
    by_genre = train.where(F.col("genre").isNotNull()).groupBy("genre").agg(F.avg("label").alias("g_mean"))
    overall = train.select(F.avg("label")).scalar()
    test = rows.where(F.col("split") == "test").join(by_genre, "genre", "left")
    scored = test.select(
        F.col("movie_name").alias("title"), F.col("label").alias("r"), F.coalesce("g_mean", overall).alias("p")
    )
    return format_report(scored)


def _pad(text: F.Column, width: int, pad: str) -> F.Column:
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), F.lit(pad))


def format_report(scored: DataFrame) -> DataFrame:
    """Rounded real and predicted ratings, symmetric accuracy and a padded text line, best first."""
    out = scored.select(
        "title",
        F.round("r", 1).alias("real"),
        F.round("p", 2).alias("predict"),
        F.round(symmetric_accuracy(F.col("p"), F.col("r")), 2).alias("accuracy"),
    )
    line = F.concat(
        _pad(F.col("title"), 13, "　"), F.lit("\t"),
        F.lit("real: "), _pad(F.col("real").cast("string"), 5, "　"), F.lit("\t"),
        F.lit("predict: "), _pad(F.col("predict").cast("string"), 5, " "), F.lit("\t"),
        F.lit("accuracy: "), F.col("accuracy").cast("string"), F.lit("%"),
    )
    return out.withColumn("line", line).orderBy(F.desc("accuracy"), "title")
