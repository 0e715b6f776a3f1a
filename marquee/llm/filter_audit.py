"""What each document filter removes, alone and in every order, kept up to date as files arrive.

Five filters look at a text alone, except that one rejects repeats: texts that a
smaller ``doc_id`` has too. Documents are streamed file by file. For every text the
smallest id so far is kept; if a smaller one arrives, the document counted as the
first until then is taken out of its counter and put into that of repeats. Counters
hold documents per part and set of failed filters, from which the effect of any
order of filters follows without looking at a document again.
"""

from __future__ import annotations

import itertools
import math
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from marquee.llm.texts import as_bytes
from marquee.session import scratch_path
from marquee.sources.tables import read_table

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT = 80  # percent of the words
MOST_CAPITALS = 10  # percent of the characters
REPEAT = 1 << FILTERS.index("E")
MICRO_BATCHES = 4  # each reads the ids kept for the texts before it
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOL = re.compile(rb"[#$%&*|]")
_CHANGES = "digest binary, doc_id {}, part string, good int, toxic int, mask int, n bigint, batch bigint"


def failed_filters(texts: pa.Array) -> pa.Array:
    """Which of the filters that need the text alone each text fails, as bits from the lowest.

    A: fewer than 100 words. B: fewer than 80 distinct ones in a hundred. C: more
    than a tenth of its characters are A to Z. D: it has one of ``#$%&*|``. Words
    are separated by ASCII white space.
    """
    masks = []
    texts = as_bytes(texts)
    for text, characters in zip(texts, pc.utf8_length(texts.cast(pa.large_string())).to_pylist(), strict=True):
        text = text.as_buffer().to_pybytes()
        words = text.split()
        capitals = len(text) - len(text.translate(None, _CAPITALS))
        masks.append(
            (len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS * characters) << 2
            | bool(_SYMBOL.search(text)) << 3)
    return pa.array(masks, pa.int32())


def _changes(docs: DataFrame, labels: DataFrame, known: DataFrame) -> DataFrame:
    """What a batch of documents changes in the counters, given the first documents of the texts that are ``known``.

    Rows with a ``digest`` are the first of their texts from now on.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.arrow_udf(failed_filters, IntegerType())("text").alias("mask"),
        F.when(F.col("doc_id").isNotNull(), F.unhex(F.md5(text))).alias("digest"))
    # Copies are summed before those of one text meet, however many there are.
    copies = read.join(labels, "doc_id", "left").groupBy("doc_id", "digest", "part", "good", "toxic", "mask").agg(F.count(F.lit(1)).alias("n"))
    new = copies.groupBy("digest", "part", "good", "toxic", "mask").agg(F.min(F.struct("doc_id", "n")).alias("first"), F.sum("n").alias("n"))
    arrived = new.select("digest", "first.doc_id", "part", "good", "toxic", "mask", F.col("first.n").alias("n"), F.col("n").alias("all"))
    own = Window.partitionBy("digest")
    stored = F.col("all").isNull()
    both = arrived.unionByName(known, allowMissingColumns=True).select(
        "*", F.min("doc_id").over(own).alias("least"), F.min(F.when(stored, F.col("doc_id"))).over(own).alias("least_before"))

    def count(mask: Column, n: Column, first: bool = False) -> Column:
        kept = lambda c: F.col(c) if first else F.lit(None).cast(both.schema[c].dataType)
        return F.struct(mask.alias("mask"), n.cast("bigint").alias("n"), kept("digest").alias("digest"), kept("doc_id").alias("doc_id"))

    mask, n = F.col("mask"), F.col("n")
    repeat = mask.bitwiseOR(F.lit(REPEAT))
    retracted = F.array(count(mask, -n), count(repeat, n))
    changes = F.when(stored, F.when((F.col("doc_id") == F.col("least_before")) & (F.col("least") < F.col("least_before")), retracted)).when(
        F.col("doc_id").eqNullSafe(F.col("least")), F.array(count(mask, n, first=True), count(repeat, F.col("all") - n))
    ).otherwise(F.array(count(repeat, F.col("all"))))
    return both.select("part", "good", "toxic", F.explode(changes).alias("change")).select(
        "change.digest", "change.doc_id", "part", "good", "toxic", "change.mask", "change.n").where("n != 0")


def count_failures(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Count documents per ``part``, labels (``good``, ``toxic``) and ``mask`` of failed filters, from a stream.

    ``docs`` is a streaming table with ``doc_id``, ``text`` and ``lang``, of which
    everything available is processed; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``. What is known is kept below ``folder``: with the same one, a later
    call only reads files that are new, and one after a failure takes up the work.

    Null texts and languages are empty. Documents without an id neither are repeats
    nor have any; rows that repeat an id and a text are each as much the first as
    the other. A document labelled twice has a label if any row says so.
    """
    spark, changes = docs.sparkSession, f"{folder}/changes"
    flag = lambda c: F.max((F.col(c) == 1).cast("int"))
    labels = labels.groupBy("doc_id").agg(flag("quality").alias("good"), flag("toxic").alias("toxic"))
    schema = _CHANGES.format(docs.schema["doc_id"].dataType.simpleString())
    spark.createDataFrame([], schema).drop("batch").write.mode("ignore").parquet(f"{changes}/batch=-1")

    def apply(batch: DataFrame, number: int) -> None:
        earlier = batch.sparkSession.read.schema(schema).parquet(changes).where(F.col("batch") < number)
        first = earlier.where("digest is not null").drop("batch")
        # A micro-batch that is run again replaces what it wrote.
        _changes(batch, labels, first).write.mode("overwrite").parquet(f"{changes}/batch={number}")

    docs.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(schema).parquet(changes).groupBy("part", "good", "toxic", "mask").agg(F.sum("n").alias("n")).where("n != 0")


def effects_by_order(counts: DataFrame) -> DataFrame:
    """The effect of every step of every order of the filters, per part, from what :func:`count_failures` returns."""
    n = 1 << len(FILTERS)

    def per_mask(condition: Column) -> Column:
        """How many documents failed each set of filters."""
        return F.array(*(F.sum(F.when(condition & (F.col("mask") == m), F.col("n")).otherwise(0)) for m in range(n)))

    parts = counts.groupBy("part").agg(
        per_mask(F.lit(True)).alias("all"), per_mask(F.coalesce(F.col("good") == 1, F.lit(False))).alias("good"),
        per_mask(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))

    def total(column: str, holds) -> Column:
        """The documents of which ``holds`` is true for the set of filters they fail."""
        chosen = F.filter(F.sequence(F.lit(0), F.lit(n - 1)), holds)
        return F.aggregate(chosen, F.lit(0).cast("bigint"), lambda done, m: done + F.element_at(column, m + 1))

    steps = F.array(*(
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(1 << FILTERS.index(order[i])).alias("own"),
                 F.lit(sum(1 << FILTERS.index(x) for x in order[:i])).alias("earlier"))
        for order in itertools.permutations(FILTERS) for i in range(len(FILTERS))))
    rows = parts.select("part", "all", "good", "toxic", F.explode(steps).alias("at")).select("part", "all", "good", "toxic", "at.*")
    own, earlier = (lambda m: m.bitwiseAND(F.col("own")) != 0), (lambda m: m.bitwiseAND(F.col("earlier")) != 0)
    removed = lambda m: own(m) & ~earlier(m)
    # Of the filters that a document fails, each comes first in an equal share of all orders.
    orders = math.factorial(len(FILTERS))
    shapley = F.aggregate(
        F.filter(F.sequence(F.lit(0), F.lit(n - 1)), own), F.lit(0).cast("bigint"),
        lambda done, m: done + F.element_at("all", m + 1) * (F.lit(orders) / F.bit_count(m)).cast("bigint"))
    return rows.select(
        "part", "filter_order", "step",
        total("all", lambda m: ~own(m) & ~earlier(m)).alias("kept"), total("all", removed).alias("removed"),
        total("all", lambda m: own(m) & earlier(m)).alias("redundant"), total("all", lambda m: m == F.col("own")).alias("unique_fails"),
        total("good", removed).alias("good_lost"), total("toxic", removed).alias("toxic_lost"), shapley.alias("shapley"))


def document_stream(spark: SparkSession, path: str, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """A stream over the Parquet files at ``path`` that takes about ``micro_batches`` batches to read them all."""
    stored = spark.read.parquet(path)
    files = math.ceil(len(stored.inputFiles()) / micro_batches)
    folder, name = path.rstrip("/").rsplit("/", 1)
    # A table may be a single file, which a stream only takes as a pattern.
    return spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", max(files, 1)).parquet(f"{folder}/{{{name}}}")


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """How five filters interact on the stored documents, per language."""
    docs = document_stream(spark, f"{root.rstrip('/')}/documents.parquet").select("doc_id", "text", "lang")
    return effects_by_order(count_failures(docs, read_table(spark, root, "labels"), scratch_path(spark, "filter-audit")))
