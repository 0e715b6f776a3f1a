"""Film profiles, credit vocabulary, multi-hot features, the ordered split and competition features.

All tables here are keyed by film (``movie_name``). Films come from
*earning* rows: daily rows with a non-null, non-zero total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import empty_array
from marquee.operators.ordinals import global_ordinal

N_CLUSTERS = 50
TRAIN_FRACTION = (7, 10)  # training films: index < 7/10 of the film count, compared exactly


def earning_rows(film_daily: DataFrame) -> DataFrame:
    """Daily rows with a non-null, non-zero total; the feature jobs use these instead of the validity filter."""
    return film_daily.where(F.col("total_box").isNotNull() & (F.col("total_box") != 0))


def _credits() -> Column:
    return F.struct(
        F.coalesce("actors", empty_array()).alias("actors"),
        F.coalesce("type", empty_array()).alias("types"),
        F.coalesce("director", F.lit("")).alias("director"),
    )


def films(earning: DataFrame) -> DataFrame:
    """One row per film: lifetime box, first seq and the credits of its first earning row."""
    return earning.groupBy("movie_name").agg(
        F.sum("total_box").alias("box"),
        F.min("seq").alias("first_seq"),
        F.min_by(_credits(), F.col("seq")).alias("c"),
    ).select("movie_name", "box", "first_seq", "c.actors", "c.types", "c.director")


def film_profile(earning: DataFrame) -> DataFrame:
    """Films with their dated revenue history ``dates``: one (day, box) per earning row, sorted.

    Repeated (day, box) pairs are counted before they are shuffled and only
    expanded in the final array, so re-imported rows cost one entry each.
    """
    pairs = (
        earning.groupBy("movie_name", F.to_date("time").alias("day"), F.col("total_box").alias("box"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    history = pairs.groupBy("movie_name").agg(F.array_sort(F.collect_list(F.struct("day", "box", "n"))).alias("_h"))
    history = history.select(
        "movie_name",
        F.flatten(F.transform("_h", lambda x: F.array_repeat(F.struct(x["day"].alias("day"), x["box"].alias("box")),
                                                             x["n"].cast("int")))).alias("dates"),
    )
    return films(earning).join(history, "movie_name").select(
        "movie_name", "box", "actors", "director", "types", "first_seq", "dates"
    )


def credit_tokens(actors: Column, types: Column, director: Column) -> Column:
    """``a_`` + actor, ``d_`` + director (if non-empty), ``t_`` + genre."""
    return F.concat(
        F.transform(F.coalesce(actors, empty_array()), lambda a: F.concat(F.lit("a_"), a)),
        F.when(F.length(director) > 0, F.array(F.concat(F.lit("d_"), director))).otherwise(empty_array()),
        F.transform(F.coalesce(types, empty_array()), lambda t: F.concat(F.lit("t_"), t)),
    )


def credit_vocabulary(earning: DataFrame) -> DataFrame:
    """Every token of every earning row, numbered 0.. in code-point order (actors, directors, genres)."""
    tokens = earning.select(
        F.explode(credit_tokens(F.col("actors"), F.col("type"), F.col("director"))).alias("token")
    ).distinct()
    return global_ordinal(tokens, ["token"], "idx").select("token", F.col("idx").cast("int").alias("idx"))


def film_features(film_table: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each film's ascending distinct vocabulary indices of its first row's credits; ``[]`` without credits.

    Tokens meet the vocabulary in a shuffle join (the vocabulary grows with the
    number of people, so it is not broadcast blindly); AQE splits hot tokens.
    """
    tokens = film_table.select(
        "movie_name", F.explode(credit_tokens(F.col("actors"), F.col("types"), F.col("director"))).alias("token")
    )
    indexed = tokens.join(vocabulary, "token").groupBy("movie_name").agg(
        F.array_sort(F.collect_set("idx")).alias("features")
    )
    return film_table.join(indexed, "movie_name", "left").withColumn(
        "features", F.coalesce("features", empty_array("int"))
    )


def ordered_split(film_table: DataFrame) -> DataFrame:
    """``film_index`` by first appearance and ``is_train`` for the first 70% of films (not random)."""
    numbered = global_ordinal(film_table, ["first_seq"], "film_index")
    n = film_table.select(F.count(F.lit(1))).scalar()
    num, den = TRAIN_FRACTION
    return numbered.withColumn("is_train", F.col("film_index") * den < n * num).withColumn(
        "split", F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test"))
    )


def standin_clusters(film_table: DataFrame) -> DataFrame:
    """Deterministic stand-in cluster ids: ``first_seq mod 50``, none for every 13th seq or featureless films."""
    cluster = F.when(
        (F.pmod("first_seq", F.lit(13)) != 0) & (F.size("features") > 0), F.pmod("first_seq", F.lit(N_CLUSTERS))
    ).cast("int")
    return film_table.select("movie_name", cluster.alias("cluster"))


def competition_features(earning: DataFrame, film_table: DataFrame, clusters: DataFrame,
                         k: int = N_CLUSTERS) -> DataFrame:
    """Each film's share against clustered rivals of its split on its showing days, and rival counts per cluster.

    A film's entries are summed by day before any join, so a title with very
    many entries has one row per day. The revenue and entries of all clustered films are one row per split and
    calendar day, with a column per cluster; these few rows go to every task, so a film's days meet them without
    being multiplied by the clusters. The film's own entries are then subtracted when it is clustered. This equals
    comparing every pair of films without ever forming the pairs.
    """
    info = film_table.select("movie_name", "split").join(clusters, "movie_name", "left")
    days = earning.groupBy("movie_name", F.col("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_box").alias("amount"))
    entries = days.join(info, "movie_name")
    rivals = entries.where(F.col("cluster").isNotNull()).groupBy("split", "day").agg(
        F.sum("amount").alias("_amount"), *[F.sum(F.when(F.col("cluster") == c, F.col("n"))).alias(f"_n{c}") for c in range(k)])
    per_film = entries.join(F.broadcast(rivals), ["split", "day"], "left").groupBy("movie_name", "split", "cluster").agg(
        F.sum("n").alias("own_n"), F.sum("amount").alias("box"),
        F.coalesce(F.sum("_amount"), F.lit(0)).alias("_amount"),
        *[F.coalesce(F.sum(f"_n{c}"), F.lit(0)).alias(f"_n{c}") for c in range(k)],
    )
    env = F.array(*[F.col(f"_n{c}") - F.when(F.col("cluster") == c, F.col("own_n")).otherwise(0) for c in range(k)])
    rival = F.col("_amount") - F.when(F.col("cluster").isNotNull(), F.col("box")).otherwise(0)
    share = F.try_divide(F.col("box").cast("double"), (F.col("box") + rival).cast("double"))
    return per_film.select("movie_name", "split", "cluster", share.alias("box_percent"), env.alias("env_features"))


def share_label(box_percent: Column) -> Column:
    """``round(100 * share, 2)``, halves away from zero."""
    return F.round(F.lit(100.0) * box_percent, 2)


def share_training_rows(competition: DataFrame, features: DataFrame, width: Column | int,
                        k: int = N_CLUSTERS) -> DataFrame:
    """Sparse regression rows: rival counts / k at 0..k-1, then multi-hot credits shifted by k."""
    joined = competition.join(features.select("movie_name", "features"), "movie_name").where(F.size("features") > 0)
    env_idx = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda c: F.element_at("env_features", c + 1) > 0)
    indices = F.concat(env_idx, F.transform("features", lambda i: i + k))
    values = F.concat(
        F.transform(env_idx, lambda c: F.element_at("env_features", c + 1) / F.lit(float(k))),
        F.transform("features", lambda i: F.lit(1.0)),
    )
    size = width if isinstance(width, Column) else F.lit(width)
    return joined.select(
        "movie_name", "split", share_label(F.col("box_percent")).alias("label"),
        indices.alias("indices"), values.alias("values"), (size + k).cast("int").alias("size"),
    )


def libsvm_line(label: Column, indices: Column) -> Column:
    """``label idx+1:1 ...``: 1-based indices of a multi-hot vector, zeros omitted."""
    pairs = F.transform(indices, lambda i: F.concat((i + 1).cast("string"), F.lit(":1")))
    return F.concat_ws(" ", label.cast("string"), pairs)
