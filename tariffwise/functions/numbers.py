"""Numeric column expressions.

Spreadsheet cells arrive as text. A cell is a number only when its trimmed text is a
plain decimal (optional sign, digits, optional point and digits); blanks, dots,
'NaN', withheld markers and thousands separators all become null, so one bad cell
never poisons a total. NaN never enters a result: Spark orders NaN above every
number, so ``NaN > 0`` would be true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
WHOLE_NUMBER = r"^[0-9]+(\.0+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(cell) -> Column:
    """True when the trimmed text of a cell is a plain decimal number."""
    return F.coalesce(F.trim(_col(cell)).rlike(PLAIN_DECIMAL), F.lit(False))


def to_number(cell) -> Column:
    """Text cell to double: the trimmed plain decimal, anything else null."""
    text = F.trim(_col(cell))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def whole_number(cell, trim: bool = True) -> Column:
    """Text cell to bigint when it is a whole number such as '2012' or '2012.0', else null.

    With ``trim=False`` surrounding spaces make the cell not a number.
    """
    text = F.trim(_col(cell)) if trim else _col(cell)
    return F.when(text.rlike(WHOLE_NUMBER), F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("bigint"))


def nan_to_null(c) -> Column:
    """Replace NaN by null, leaving every other value as it is."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def scale_units(c, factor: float) -> Column:
    """Unit change by a constant factor (thousand dollars to dollars, MWh to kWh, cents to dollars)."""
    return _col(c) * F.lit(float(factor))


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator, null when either is null or the denominator is 0."""
    return F.try_divide(_col(numerator), _col(denominator))


def cost_variance(rate, benchmark, quantity) -> Column:
    """(rate - benchmark) * quantity: what was paid above the benchmark; negative is a saving."""
    return (_col(rate) - _col(benchmark)) * _col(quantity)
