"""Text column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _like_literal(text: str) -> str:
    """Escape LIKE wildcards so a configured name matches only itself."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def contains_ignore_case(c, text: str) -> Column:
    return _col(c).ilike(f"%{_like_literal(text)}%")


def starts_with_any(c, prefixes: Iterable[str], ignore_case: bool = True) -> Column:
    """True when the text starts with any of the prefixes."""
    col = _col(c)
    tests = [col.ilike(f"{_like_literal(p)}%") if ignore_case else col.startswith(p) for p in prefixes]
    result = tests[0]
    for t in tests[1:]:
        result = result | t
    return result


def default_value(c, default: str) -> Column:
    """A missing value becomes the default."""
    return F.coalesce(_col(c), F.lit(default))


def map_values(c, mapping: Sequence[tuple[str, str]], default: str | None) -> Column:
    """Exact-text lookup in a short literal mapping; anything unlisted, null included, gets the default."""
    expr = None
    col = _col(c)
    for key, value in mapping:
        expr = F.when(col == F.lit(key), F.lit(value)) if expr is None else expr.when(col == F.lit(key), F.lit(value))
    fallback = F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def normalize_name(c) -> Column:
    """Supplier name for matching: periods and commas removed, white space (any Unicode space)
    collapsed and trimmed, upper case. Null stays null."""
    text = F.regexp_replace(_col(c), r"[.,]", "")
    text = F.regexp_replace(text, r"(?U)\s+", " ")
    text = F.regexp_replace(text, r"^ | $", "")
    return F.upper(text)


def clean_text(c, length: int | None = None) -> Column:
    """Surrounding white space (any Unicode space) removed; optionally only the first characters."""
    text = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    if length is not None:
        text = F.substring(text, 1, length)
    return text


def leading_rate(c) -> Column:
    """Leading 'digits, point, one digit' of a rate cell in cents, as dollars: '16.63' gives 0.166."""
    head = F.regexp_extract(_col(c), r"^([0-9]+\.[0-9])", 1)
    return F.when(head != "", head.try_cast("double") / F.lit(100.0))


def bucket_other(c, keep: Iterable[str], other: str = "Other") -> Column:
    """Keep listed values; every other value, and a missing one, becomes ``other``."""
    col = _col(c)
    return F.when(col.isin(*list(keep)), col).otherwise(F.lit(other))
