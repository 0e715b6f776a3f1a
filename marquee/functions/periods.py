"""Calendar keys derived from ``yyyy-MM-dd`` day strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(day: Column | str) -> Column:
    """``yyyy-MM``: the first seven characters of a day string."""
    return F.substring(F.col(day) if isinstance(day, str) else day, 1, 7)


def year_of(day_or_month: Column | str) -> Column:
    """``yyyy``: the first four characters of a day or month string."""
    col = F.col(day_or_month) if isinstance(day_or_month, str) else day_or_month
    return F.substring(col, 1, 4)


def date_spine(start: Column | str, end: Column | str, step_days: int = 1, fmt: str = "yyyy-MM-dd") -> Column:
    """Every day from ``start`` to ``end`` inclusive, as text in ``fmt``; empty when ``start > end``.

    Both ends are parsed with ``fmt`` (``yyyy-MM-dd`` or ``yyyyMMdd``). Use with ``explode``.
    """
    s = F.to_date(F.col(start) if isinstance(start, str) else start, fmt)
    e = F.to_date(F.col(end) if isinstance(end, str) else end, fmt)
    days = F.sequence(s, e, F.expr(f"INTERVAL {step_days} DAY"))
    return F.when(s <= e, F.transform(days, lambda d: F.date_format(d, fmt))).otherwise(F.array().cast("array<string>"))


def month_spine(start_month: Column | str, end_month: Column | str) -> Column:
    """Months ``yyyy-MM`` from ``start_month`` up to but excluding ``end_month``."""
    s = F.to_date(F.concat(F.col(start_month) if isinstance(start_month, str) else start_month, F.lit("-01")))
    e = F.to_date(F.concat(F.col(end_month) if isinstance(end_month, str) else end_month, F.lit("-01")))
    months = F.sequence(s, F.add_months(e, -1), F.expr("INTERVAL 1 MONTH"))
    return F.when(s < e, F.transform(months, lambda d: F.date_format(d, "yyyy-MM"))).otherwise(
        F.array().cast("array<string>"))
