"""Document quality from the text itself and from what else its site publishes.

A classifier reads each text alone. Hierarchical empirical Bayes then estimates
how good the documents of each site, and of each path within a site, are: small
paths are drawn towards their site, small sites towards the whole corpus, the
more so the less sites differ from each other. A document's own evidence is
combined with that expectation, which leaves the document itself out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from marquee.llm.language import held_out
from marquee.llm.texts import as_bytes, blocks
from marquee.session import scratch_path
from marquee.sources.tables import read_table

#: Kinds of bytes whose shares describe a text.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:'\"()-", b"!?", b"|#$%&*+/<=>@[\\]^_`{}~"]
LEAST_SURE, MOST_SURE = 1.0, 1e6  # bounds of how many documents a prior weighs


def _kinds() -> np.ndarray:
    kinds = np.full(256, len(KINDS), np.int64)
    for i, own in enumerate(KINDS):
        kinds[list(own)] = i
    return kinds


def describe(texts: pa.Array) -> pa.Array:
    """Shares of the kinds of bytes, the share of repeated lines, and the logarithm of the length."""
    kinds, width, parts = _kinds(), len(KINDS) + 1, []
    for data, offsets in blocks(texts):
        sizes = np.diff(offsets)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        counts = np.bincount(doc * width + kinds[data], minlength=len(sizes) * width).reshape(-1, width)
        parts.append(np.column_stack([counts / np.maximum(sizes, 1)[:, None], np.log1p(sizes)]))
    lines = [x.as_buffer().to_pybytes().split(b"\n") for x in as_bytes(texts)]
    repeated = np.array([1 - len(set(x)) / len(x) for x in lines])
    rows = np.column_stack([np.concatenate(parts), repeated]) if parts else np.zeros((0, width + 2))
    return pa.array(list(rows), pa.list_(pa.float64()))


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def _weight(groups: DataFrame, parent_mean: Column) -> float:
    """How many documents the parent's mean is worth, by the spread of group means beyond chance."""
    mean = F.col("total") / F.col("n")
    chance = parent_mean * (1 - parent_mean)
    row = groups.where("n > 1").agg(F.sum(F.col("n") * (mean - parent_mean) ** 2), F.sum(chance), F.sum(F.col("n") * chance)).first()
    if not row[2]:
        return LEAST_SURE
    spread = max(row[0] - row[1], 0.0) / row[2]  # between groups, as a share of the variance of single documents
    return min(max(1 / spread - 1 if spread else MOST_SURE, LEAST_SURE), MOST_SURE)


def combine(evidence: DataFrame) -> DataFrame:
    """Combine rows (``site``, ``path``, ``chance``, ...) with what their path and site lead one to expect.

    Adds ``expected`` and ``score``. Rows without a site or path share one of
    their own. Site and path totals are summed before they are joined back.
    """
    rows = evidence.withColumns({"site": F.coalesce("site", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    overall = rows.agg(F.avg("chance")).first()[0] or 0.5
    paths = rows.groupBy("site", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("chance").alias("total"))
    sites = paths.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    of_site = _weight(sites, F.lit(overall))
    means = sites.select("site", F.col("n").alias("site_n"), F.col("total").alias("site_total"))
    paths = paths.join(means, "site")
    of_path = _weight(paths, (F.col("site_total") + of_site * overall) / (F.col("site_n") + of_site))
    site_mean = (F.col("site_total") - F.col("chance") + of_site * overall) / (F.col("site_n") - 1 + of_site)
    expected = (F.col("total") - F.col("chance") + of_path * site_mean) / (F.col("n") - 1 + of_path)
    odds = _logit(F.col("chance")) + _logit(F.col("expected")) - _logit(F.lit(overall))
    return rows.join(paths, ["site", "path"]).withColumn("expected", expected).withColumn("score", 1 / (1 + F.exp(-odds))).drop(
        "n", "total", "site_n", "site_total")


def score(docs: DataFrame, labels: DataFrame, site: str, path: str) -> DataFrame:
    """Score every row of ``docs``, learning from rows (``doc_id``, ``quality``) of ``labels``.

    Returns ``doc_id``, ``site``, ``path``, ``chance`` (by the text alone),
    ``expected`` (by its path and site) and ``score``. A null text is an empty
    one. Without labels of both kinds the text alone says nothing: ``chance`` is
    the share of good labels, or one half. An empty table gives no rows.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "described")
    docs.select("doc_id", F.col(site).cast("string").alias("site"), F.col(path).cast("string").alias("path"),
                F.arrow_udf(describe, ArrayType(DoubleType()))("text").alias("features")).write.parquet(stored)
    rows = spark.read.parquet(stored).withColumn("features", array_to_vector("features"))
    training = rows.join(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id")
    training = training.select("features", "label")
    kinds = [r["label"] for r in training.select("label").distinct().collect()]
    if len(kinds) == 2:
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(training)
        weights, bias = model.coefficients.toArray().tolist(), float(model.intercept)
        values = spark.read.parquet(stored)
        terms = F.zip_with("features", F.array(*map(F.lit, weights)), lambda x, w: x * w)
        chance = 1 / (1 + F.exp(-(F.aggregate(terms, F.lit(bias), lambda a, b: a + b))))
    else:
        values, chance = spark.read.parquet(stored), F.lit(kinds[0] if kinds else 0.5)
    return combine(values.select("doc_id", "site", "path", chance.alias("chance")))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every stored document; its source is the site, its language there the path."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return score(docs, labels.where(~held_out()), "source", "lang").select(
        "doc_id", held_out().alias("held_out"), "chance", "expected", "score", (F.col("score") >= 0.5).alias("kept"))
