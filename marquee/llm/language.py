"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in one pass; the table of log-probabilities
has a fixed number of buckets per language and is sent to every task, which adds
up the rows of a text's n-grams in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import as_bytes, blocks
from marquee.sources.tables import read_table

BUCKETS = 1 << 14
SMOOTHING = 0.5
UNDECIDED = "und"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def ngram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that start at each byte of a block; the last two start none."""
    low = _LOWER[data].astype(np.uint32)
    return ((low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``lang``, ``bucket`` and ``n`` over all rows with a ``lang`` and a ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                texts = batch.filter(pa.compute.equal(batch.column(0), lang)).column(1)
                held = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for data, _ in blocks(texts):
                    if len(data) > 2:
                        held += np.bincount(ngram_buckets(data), minlength=BUCKETS)
        for lang, held in counts.items():
            full = np.flatnonzero(held)
            yield pa.record_batch([pa.array([lang] * len(full), pa.string()), pa.array(full), pa.array(held[full])], ["lang", "bucket", "n"])

    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    return labelled.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log-probabilities per bucket and language. ``fit`` learns them; ``predict`` is a column of (lang, score)."""

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages, self.table = languages, table

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Count every labelled row of ``docs``; the result has one table of ``BUCKETS`` rows per language."""
        counts = count_ngrams(docs).toPandas()
        languages = sorted(counts["lang"].unique())
        table = np.full((BUCKETS, max(len(languages), 1)), SMOOTHING)
        table[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
        return cls(languages, np.log(table / table.sum(axis=0)).astype(np.float32))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each language given each text, all languages being as likely beforehand.

        Neighbouring n-grams overlap, so the evidence is counted as a third of their number.
        """
        parts = []
        for data, offsets in blocks(texts):
            total = np.zeros((len(offsets) - 1, self.table.shape[1]))
            if len(data) > 2:
                grams = ngram_buckets(data)
                for k in range(self.table.shape[1]):
                    sums = np.concatenate([[0], np.cumsum(self.table[:, k][grams], dtype=np.float64)])
                    low = np.minimum(offsets[:-1], len(grams))
                    total[:, k] = sums[np.maximum(np.minimum(offsets[1:] - 2, len(grams)), low)] - sums[low]
            parts.append(total / 3)
        if not parts:
            return np.zeros((0, self.table.shape[1]))
        total = np.concatenate(parts)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, spark: SparkSession, text: str | Column) -> Column:
        """(``lang``, ``score``) of a text column; a null text or one without a letter is ``und`` with score 0."""
        shared, kind = spark.sparkContext.broadcast(self), pa.struct([("lang", pa.string()), ("score", pa.float64())])

        @F.arrow_udf("lang string, score double")
        def language(texts: pa.Array) -> pa.Array:
            model = shared.value
            lettered = np.array([any(map(str.isalpha, x.as_py() or "")) for x in texts], bool)
            lettered &= bool(model.languages)
            odds = model.scores(as_bytes(texts))
            best = odds.argmax(axis=1)
            names = np.array(model.languages or [UNDECIDED], object)[best]
            return pa.StructArray.from_arrays(
                [pa.array(np.where(lettered, names, UNDECIDED), pa.string()), pa.array(np.where(lettered, odds.max(axis=1), 0.0))],
                fields=list(kind))

        return language(text)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept for tests: a quarter of them, by the checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def keep_languages(docs: DataFrame, model: LanguageModel, languages: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` in one of ``languages``, by default in any; texts without a letter go.

    Where ``lang`` is null it becomes the language found. A model without languages
    keeps every text that has a letter and adds nothing.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The generator keeps the prediction below the filter, so that each text is read once.
    found = F.explode(F.array(model.predict(docs.sparkSession, "text")["lang"])).alias("language found")
    kept = docs.select("*", found)
    kept = kept.where(kept["language found"].isin(languages) if languages else kept["language found"] != UNDECIDED)
    return kept.withColumn("lang", F.coalesce("lang", "language found")).drop("language found")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every stored document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = LanguageModel.fit(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), model.predict(spark, "text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
