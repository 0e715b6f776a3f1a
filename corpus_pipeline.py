"""From raw documents to packed training sequences.

Every stage is a function of (session, documents so far, folder of stored
tables). Its result is written as Parquet and read again as the documents of the
next one. All stages but the last return the columns of ``documents``. Those that
hand texts to Python set the session to small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontaminate, exact_dedup, language, near_dedup, packing
from marquee.llm.tokens import vocabulary_path
from marquee.session import scratch_path, small_batches
from marquee.sources.tables import read_table


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, named where it was missing; those without a letter go."""
    small_batches(spark)
    return language.keep_languages(docs, language.LanguageModel.fit(docs))


def exact_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id."""
    small_batches(spark)
    return exact_dedup.keep_one(docs)


def near_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that are nearly the same, the document with the smallest id."""
    small_batches(spark)
    return near_dedup.keep_one(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items."""
    return decontaminate.remove_documents(docs, read_table(spark, sf_dir, "benchmark"))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens, with their token ids."""
    small_batches(spark)
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("language", language_stage),
    ("exact duplicates", exact_stage),
    ("near duplicates", near_stage),
    ("benchmark passages", benchmark_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; intermediate tables go to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
