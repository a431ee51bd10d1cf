"""Aggregate measures. Every one is an algebraic aggregate, so Spark combines partial results
on the map side and a hot group never has to sit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwise.functions.numbers import nan_to_null, safe_ratio


def sum_where(value, condition: Column) -> Column:
    """Sum of value over rows meeting the condition; null when there is none or all are null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, v))


def weighted_mean(rate: str, weight: str) -> Column:
    """sum(weight * rate) over rows with both values / sum(weight) over rows with a weight.

    A row with a null rate keeps its weight in the divisor. Null when no row has both values
    or the divisor is null or 0.
    """
    both = F.col(rate).isNotNull() & F.col(weight).isNotNull()
    numerator = F.sum(F.when(both, F.col(weight) * F.col(rate)))
    return safe_ratio(numerator, F.sum(F.col(weight)))


def clean_sum(c: str) -> Column:
    """Sum ignoring nulls and NaN; null when nothing is left."""
    return F.sum(nan_to_null(F.col(c)))


def with_group_values(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Attach per-group aggregates to every row of the group (nulls in keys equal to each other).

    The aggregate is combined on the map side and joined back on the keys, so a group holding
    a large share of the rows is split by adaptive skew handling instead of being buffered in
    one task as a window over that group would be.
    """
    grouped = df.groupBy(*keys).agg(*aggregates)
    renamed = grouped.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
        *[c for c in grouped.columns if c not in keys],
    )
    condition = [df[k].eqNullSafe(renamed[f"_key_{i}"]) for i, k in enumerate(keys)]
    return df.join(renamed, condition, "left").drop(*[f"_key_{i}" for i in range(len(keys))])
