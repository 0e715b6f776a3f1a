"""Amounts written as text: ``0.57万``, ``1.2亿``, ``12.34%``.

Numbers are read as decimals, never floats, so ``0.57万`` is exactly 5700.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chinese magnitude suffixes: thousand, ten thousand, hundred million.
UNIT_FACTORS = {"千": 1_000, "万": 10_000, "亿": 100_000_000}

# Text is cut after eight decimals: the largest unit is 1e8, so later ones never reach a whole amount.
_DECIMAL, _FACTOR = "decimal(28,8)", "decimal(9,0)"  # their product stays exact
_BLANK = r"[\s\x{A0}\x{3000}]"


def _stripped(text: Column | str) -> Column:
    """Text without white space around it, wide and non-breaking blanks included."""
    return F.regexp_replace(F.col(text) if isinstance(text, str) else text, f"^{_BLANK}+|{_BLANK}+$", "")


def _unit_factor(unit: Column) -> Column:
    factor = F.lit(1)
    for suffix, value in UNIT_FACTORS.items():
        factor = F.when(unit == suffix, F.lit(value)).otherwise(factor)
    return factor.cast(_FACTOR)


def parse_amount(text: Column | str) -> Column:
    """A decimal number with an optional trailing unit, truncated to a bigint.

    Surrounding white space is ignored; text that is not such a number gives null.
    """
    col = _stripped(text)
    pattern = r"^([0-9]+(?:\.[0-9]{1,8})?|\.[0-9]{1,8})[0-9]*\s*([千万亿]?)$"
    number = F.regexp_extract(col, pattern, 1)
    unit = F.regexp_extract(col, pattern, 2)
    value = F.when(number != "", number.try_cast(_DECIMAL))
    return (value * _unit_factor(unit)).cast("bigint")


def amount_from_text(text: Column | str) -> Column:
    """Free text to an amount: its digits and decimal points form the number;
    a trailing 千, 万 or 亿 scales it. Text without a digit gives null."""
    col = _stripped(text)
    number = F.regexp_replace(F.regexp_replace(col, r"[^0-9.]", ""), r"(\.[0-9]{8})[0-9]+$", "$1")
    unit = F.substring(col, -1, 1)
    value = F.when(F.regexp_like(col, F.lit("[0-9]")), number.try_cast(_DECIMAL))
    return (value * _unit_factor(unit)).cast("bigint")


def parse_percent(text: Column | str) -> Column:
    """``12.34%`` to 0.1234: strip ``%``, divide by 100, round half up to 4 places."""
    col = _stripped(text)
    value = F.replace(col, F.lit("%"), F.lit("")).try_cast(_DECIMAL)
    return F.round(value / F.lit(100), 4).cast("double")
