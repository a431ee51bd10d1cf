"""Display labels for report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_label(
    c, scale: float = 1_000_000.0, digits: int = 1, suffix: str = "M", sign_first: bool = False
) -> Column:
    """Value / scale rounded half away from zero, with a dollar sign and suffix; null stays null.

    Web style puts the sign after the dollar sign ('$-3.0M'); ``sign_first`` gives the
    spreadsheet style ('-$3.0M').
    """
    rounded = F.round(_col(c) / F.lit(float(scale)), digits)
    if not sign_first:
        label = F.concat(F.lit("$"), F.format_string(f"%.{digits}f", rounded), F.lit(suffix))
    else:
        sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
        label = F.concat(sign, F.lit("$"), F.format_string(f"%.{digits}f", F.abs(rounded)), F.lit(suffix))
    return F.when(rounded.isNotNull(), label)


def rate_label(c, digits: int = 2, unit: str = "/kwh") -> Column:
    """A price per kWh for display, as in '$0.11/kwh' (or '$0.1061' with four digits and no unit)."""
    rounded = F.round(_col(c), digits)
    return F.when(rounded.isNotNull(), F.concat(F.lit("$"), F.format_string(f"%.{digits}f", rounded), F.lit(unit)))


def range_label(low, high) -> Column:
    """'2012 - 2023'; null when either end is missing."""
    return F.concat(_col(low).cast("string"), F.lit(" - "), _col(high).cast("string"))
