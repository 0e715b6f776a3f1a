"""Documents invented for the tests, with the odd rows that every operator has to take."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Columns of the documents table, and extra ones whose names operators use themselves.
SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, key string, id string, "
    "digest string, words string, root string, size int, shard int, place int, hits string, ids string"
)


def words_of(text: str | None) -> list[str]:
    """The words of a text with A-Z lower-cased, found by the pattern that defines them."""
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed: int, n: int) -> str:
    """Invented text of ``n`` words."""
    draw = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sal", "vor", "né", "xi", "um"]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(n))


def odd_rows() -> list[tuple[int | None, str | None]]:
    """(doc_id, text): nulls, empty and blank texts, repeats, repeated ids, a very long text and odd characters."""
    long = prose(1, 30_000)
    return [
        (1, None), (2, ""), (3, "   \n\t "), (4, "Word"), (5, "word"), (6, "WORD"), (7, prose(2, 40)), (8, prose(2, 40)),
        (9, prose(2, 40).upper()), (10, long), (11, long + " end"), (12, "3.14   + 42"), (12, prose(3, 12)), (12, prose(3, 12)),
        (None, prose(4, 20)), (None, None), (-5, "东京 は 大きい 都市 です。\r\n\x1f<|endoftext|> tab\tend\0"), (13, "a" * 5000),
        (14, "\n\nLicensed under CC BY 4.0\nAll rights reserved."), (15, prose(5, 2000)), (16, prose(5, 1999)),
    ]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Rows (doc_id, text) with every column of ``SCHEMA``; some of the others are null."""
    extra = ["row", "key", "id", "digest", "words", "root", 7, 7, 7, "hits", None]
    return spark.createDataFrame([(i, t, "en" if n % 3 else None, "made-up", len(t or ""), *extra) for n, (i, t) in enumerate(rows)], SCHEMA)
