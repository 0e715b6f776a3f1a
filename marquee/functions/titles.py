"""Film title normalisation for matching the two ranking feeds.

Titles are first rewritten by an ordered list of alias rules (regular
expression, replacement), each rule seeing the previous one's output. The
matching key then lower-cases the aliased title, deletes ASCII punctuation,
digits, Latin letters and white space, and deletes stop phrases in order.
Rules are plain arguments, so Catalyst folds them into literal patterns that
are compiled once per task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything the key drops besides stop phrases: ASCII punctuation, digits,
# Latin letters and white space, wide and non-breaking blanks included.
KEY_DROP_PATTERN = r"[!-/:-@\[-`{-~0-9A-Za-z\s\x{A0}\x{3000}]"


def _java_replacement(text: str) -> str:
    """Quote ``\\`` and ``$`` so a replacement is inserted literally."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def apply_aliases(title: Column | str, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply ``(pattern, replacement)`` rules in order, each a replace-all."""
    col = F.col(title) if isinstance(title, str) else title
    for pattern, replacement in rules:
        col = F.regexp_replace(col, F.lit(pattern), F.lit(_java_replacement(replacement or "")))
    return col


def title_key(aliased: Column | str, stop_phrases: Iterable[str]) -> Column:
    """The lossy matching key of an aliased title; ``''`` never matches."""
    col = F.col(aliased) if isinstance(aliased, str) else aliased
    col = F.regexp_replace(F.lower(col), F.lit(KEY_DROP_PATTERN), F.lit(""))
    for phrase in stop_phrases:
        col = F.replace(col, F.lit(phrase), F.lit(""))
    return col


def load_rules(rules: DataFrame) -> tuple[list[tuple[str, str]], list[str]]:
    """Split a rules table ``(pos, stage, pattern, replacement)`` into alias
    rules and stop phrases, each in ``pos`` order.

    The rules table is a small fixed lookup; its size is checked before it
    is brought to the driver to be folded into the plan as literals.
    """
    limit = 10_000
    rows = rules.select("pos", "stage", "pattern", "replacement").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"title rules table has more than {limit} rows")
    rows.sort(key=lambda r: r["pos"])
    aliases = [(r["pattern"], r["replacement"]) for r in rows if r["stage"] == "alias"]
    stops = [r["pattern"] for r in rows if r["stage"] == "stop"]
    return aliases, stops
