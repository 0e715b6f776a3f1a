"""Column expressions shared by the operators: periods, amounts, titles and text clean-up."""

from marquee.functions.amounts import amount_from_text, parse_amount, parse_percent
from marquee.functions.periods import date_spine, month_of, month_spine, year_of
from marquee.functions.text import (
    clean_cast,
    empty_array,
    film_id_from_url,
    parse_duration,
    parse_release_day,
    symmetric_accuracy,
)
from marquee.functions.titles import apply_aliases, title_key

__all__ = [
    "amount_from_text",
    "apply_aliases",
    "clean_cast",
    "date_spine",
    "empty_array",
    "film_id_from_url",
    "month_of",
    "month_spine",
    "parse_amount",
    "parse_duration",
    "parse_percent",
    "parse_release_day",
    "symmetric_accuracy",
    "title_key",
    "year_of",
]
