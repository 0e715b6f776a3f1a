"""Text clean-up for crawled film attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_array(element_type: str = "string") -> Column:
    """A typed empty array, the default for a missing list."""
    return F.array().cast(f"array<{element_type}>")


def parse_duration(text: Column | str) -> Column:
    """All ASCII digits of the text concatenated into one integer; null when there are none."""
    digits = F.regexp_replace(_col(text), r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("int"))


def parse_release_day(text: Column | str) -> Column:
    """Days since release; the preview marker ``点映`` counts as day 0."""
    col = F.trim(_col(text))
    return F.when(col == "点映", F.lit(0)).otherwise(col.try_cast("int"))


def film_id_from_url(href: Column | str) -> Column:
    """``/film/<id>/boxoffice`` to ``<id>``: drop the last 10, then the first 6 characters."""
    col = _col(href)
    return F.substring(col, F.lit(7), F.greatest(F.length(col) - 16, F.lit(0)))


def clean_cast(names: Column | str) -> Column:
    """Normalise a scraped cast list.

    ``．`` becomes ``·``; the last name is dropped when it contains an earlier
    one (two names glued together by the page); repeats are removed keeping
    first-seen order.
    """
    fixed = F.transform(_col(names), lambda n: F.replace(n, F.lit("．"), F.lit("·")))
    n = F.size(fixed)
    last = F.element_at(fixed, -1)
    head = F.slice(fixed, 1, n - 1)
    glued = (n > 1) & F.exists(head, lambda e: F.contains(last, e))
    trimmed = F.when(glued, head).otherwise(fixed)
    return F.array_distinct(trimmed)


def symmetric_accuracy(prediction: Column | str, real: Column | str) -> Column:
    """``100 * (1 - |(p - r) / (p + r)|)``; null when ``p + r`` is 0."""
    p, r = _col(prediction), _col(real)
    return F.lit(100.0) * (F.lit(1.0) - F.abs(F.try_divide(p - r, p + r)))
