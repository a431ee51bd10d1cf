"""Date column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of spreadsheet day serials.
SHEET_EPOCH = "1899-12-30"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "MM")


def calendar_year(c, as_type: str = "bigint") -> Column:
    """Year of a date as bigint (tables) or int (reports)."""
    return F.year(_col(c)).cast(as_type)


def through_year(c, end_year: int) -> Column:
    """Predicate: the date falls in end_year or earlier. A plain comparison, so it reaches the scan."""
    return _col(c) < F.lit(f"{end_year + 1:04d}-01-01").cast("date")


def sheet_date(cell) -> Column:
    """Date cell of a workbook: 'yyyy-MM-dd HH:mm:ss' text, or a whole day serial counted from 1899-12-30."""
    text = _col(cell)
    from_text = F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
    serial = F.when(text.rlike(r"^[0-9]{1,7}$"), text.try_cast("int"))
    from_serial = F.date_add(F.lit(SHEET_EPOCH).cast("date"), serial)
    return F.coalesce(from_text, from_serial)


def parse_date(c, formats: Sequence[str]) -> Column:
    """The first of several date forms that reads the text; null when none does."""
    text = _col(c)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])
