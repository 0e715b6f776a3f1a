"""Remove benchmark passages from training text.

Every run of 13 words of a benchmark item is a window; a shorter item is one
window. The windows form a hash table that is sent to all tasks, where every run
of words of every document is looked up; a benchmark with more windows than the
table may hold is joined by shuffling instead. Hits are confirmed word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import scratch_path
from marquee.sources.tables import read_table

WINDOW = 13
TABLE_WINDOWS = 200_000  # about 40 MB in each executor
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word in its original case with what follows it up to the next word.
PIECE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; none for null."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(low, F.lit(f"({WORD})"), 1)


def _codes(words: str | Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct window of the items: its ``window`` of words, their ``code`` and the ``items`` that hold it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    width = F.least(F.lit(WINDOW), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - width + 1)
    windows = items.where("size(words) > 0").select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items")).withColumn("code", F.xxhash64(_codes("window")))


def _runs(width: int) -> Column:
    """(start, code) of every run of ``width`` words."""
    starts = F.when(F.size("codes") >= width, F.sequence(F.lit(0), F.size("codes") - width)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.xxhash64(F.slice("codes", i + 1, width)).alias("code")))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents repeat benchmark items.

    Returns one row per row of ``docs``: ``row`` (all its columns), ``words``,
    ``hits`` (start, end and items of each run of words found, in order),
    ``n_hit`` (words inside any of them) and ``items``, sorted as text. A null
    text has no words, and an item without words no windows; empty tables give
    no rows or no hits. Repeated rows each get the hits of their text.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "benchmark-windows")
    benchmark_windows(benchmark).write.parquet(path)
    windows = spark.read.parquet(path)
    widths = windows.groupBy(F.size("window").alias("width")).count().collect()  # at most WINDOW rows
    table = F.broadcast(windows) if sum(r["count"] for r in widths) <= TABLE_WINDOWS else windows

    # Hits depend on the text alone, so its digest names the rows they belong to.
    digest = F.md5(F.coalesce("text", F.lit("")))
    codes = docs.select(digest.alias("digest"), _codes(words_of(F.col("text"))).alias("codes"))
    runs = F.concat(*(_runs(r["width"]) for r in widths)) if widths else F.array().cast("array<struct<start:int,code:bigint>>")
    hits = codes.select("digest", F.explode(runs).alias("run")).select("digest", "run.*").join(table, "code")
    end = F.col("start") + F.size("window")
    by_text = hits.groupBy("digest").agg(F.collect_set(F.struct("start", end.alias("end"), "window", "items")).alias("likely"))

    rows = docs.select(F.struct("*").alias("row"), digest.alias("digest")).join(by_text, "digest", "left")
    rows = rows.select("row", words_of(F.col("row.text")).alias("words"), "likely")
    same = F.filter("likely", lambda x: F.slice("words", x["start"] + 1, F.size(x["window"])) == x["window"])
    found = F.transform(F.array_sort(same), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["items"].alias("items")))
    rows = rows.select("row", "words", F.coalesce(found, F.array().cast("array<struct<start:int,end:int,items:array<string>>>")).alias("hits"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, x: F.struct(F.greatest(done["end"], x["end"]).alias("end"),
                                 (done["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(done["end"], x["start"]))).alias("n")),
        lambda done: done["n"])
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda x: x["items"]))))
    return rows.select("row", "words", "hits", covered.cast("bigint").alias("n_hit"), items.alias("items"))


def is_contaminated() -> Column:
    """A twentieth of the words or more lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.size("words"))


def remove_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones, with their own columns."""
    return find_passages(docs, benchmark).where(~is_contaminated()).select("row.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; other texts stay as they are."""

    def outside(_: Column, i: Column) -> Column:
        return ~F.exists("hits", lambda x: (x["start"] <= i) & (i < x["end"]))

    text = F.col("row.text")
    pieces = F.regexp_extract_all(text, F.lit(f"({PIECE})"), 1)
    before = F.regexp_extract(text, r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    cut = F.concat(before, F.array_join(F.filter(pieces, outside), ""))
    found = find_passages(docs, benchmark)
    return found.withColumn("row", F.col("row").withField("text", F.when(F.size("hits") > 0, cut).otherwise(text))).select("row.*")


def scan_for_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """How much of every stored document repeats benchmark items, and which ones."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "row.doc_id", F.size("words").cast("bigint").alias("n_words"), "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
