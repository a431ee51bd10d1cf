"""Step-function series: a value holds from its start date until the next change of the same key.

``validity_intervals`` turns change rows into closed date ranges with one window per key.
``expand_months`` turns each range into the calendar months it touches, which makes the
range join with monthly data an equi-join on (key, month): it partitions on both columns,
so a district with many changes or many load rows spreads over many tasks instead of one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffwise.functions.dates import month_start


COPIES = "_copies"
# Largest number of copies one generated row expands into at once.
REPLICATE_CHUNK = 10000


def weighted_validity_intervals(
    changes: DataFrame,
    keys: Sequence[str],
    start: str,
    value: str,
    as_of: dt.date,
    end: str = "end_date",
) -> DataFrame:
    """Validity intervals in weighted form: distinct (keys, start, value, end) with their number of copies.

    Rows are ordered by start, then value ascending with nulls last; each row's interval ends
    the day before the next row starts, or at ``as_of`` for the last row. Rows with a null key
    or start are dropped. Nothing is clipped at ``as_of``; an end before the start is kept.

    Only the last row of each (key, start) in that order reaches the next start; every other
    row with the same start ends the day before it began. So the only window runs over
    distinct (key, start) points, at most one per calendar day per key, however many rows
    repeat or share a key; the rows themselves are only counted and joined.
    """
    kept = changes
    for k in list(keys) + [start]:
        kept = kept.filter(F.col(k).isNotNull())
    copies = kept.groupBy(*keys, start, value).agg(F.count(F.lit(1)).alias(COPIES))
    # One row per (key, start): the value that sorts last (a null if any, else the largest).
    points = copies.groupBy(*keys, start).agg(
        F.max(F.col(value).isNull()).alias("_last_is_null"), F.max(value).alias("_last_value")
    )
    by_start = Window.partitionBy(*keys).orderBy(start)
    points = points.withColumn(
        "_reach", F.coalesce(F.date_sub(F.lead(start).over(by_start), 1), F.lit(as_of).cast("date"))
    )
    joined = copies.join(points, [*keys, start])
    is_last = F.coalesce(
        F.when(F.col("_last_is_null"), F.col(value).isNull()).otherwise(F.col(value) == F.col("_last_value")),
        F.lit(False),
    )
    short_end = F.date_sub(F.col(start), 1)
    n = F.col(COPIES)
    # The last value's copies: one reaches the next start, the others end at once.
    pieces = F.when(
        is_last,
        F.array(
            F.struct(F.col("_reach").alias(end), F.lit(1).cast("bigint").alias(COPIES)),
            F.struct(short_end.alias(end), (n - 1).alias(COPIES)),
        ),
    ).otherwise(F.array(F.struct(short_end.alias(end), n.alias(COPIES))))
    return (
        joined.select(*keys, start, value, F.inline(pieces))
        .filter(F.col(COPIES) > 0)
    )


def replicate(df: DataFrame, count: str = COPIES, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """One row per copy: each row repeated ``count`` times, in pieces of at most ``chunk`` copies.

    A row with a huge count never becomes one huge array: it first becomes count / chunk
    pieces, and each piece expands into at most ``chunk`` rows.
    """
    n = F.col(count)
    pieces = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / F.lit(chunk)).cast("bigint"))
    staged = df.withColumn("_piece", F.explode(pieces)).withColumn(
        "_size", F.least(F.lit(chunk).cast("bigint"), n - F.col("_piece") * F.lit(chunk))
    )
    return staged.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("_size").cast("int")))).drop(
        "_piece", "_size", "_one", count
    )


def validity_intervals(
    changes: DataFrame,
    keys: Sequence[str],
    start: str,
    value: str,
    as_of: dt.date,
    end: str = "end_date",
) -> DataFrame:
    """One row per change row (repeats kept) with its validity interval; see weighted_validity_intervals."""
    return replicate(weighted_validity_intervals(changes, keys, start, value, as_of, end))


def expand_months(intervals: DataFrame, start: str, end: str, month: str = "month") -> DataFrame:
    """One row per calendar month an interval touches, both ends inclusive; none for a reversed interval."""
    first = month_start(start)
    last = month_start(end)
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    return intervals.withColumn(month, F.explode(months))


def asof_lookup(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    event_date: str,
    start: str,
    value: str,
    start_out: str = "rate_start_date",
) -> DataFrame:
    """For every event row, the change of the same key with the latest start on or before its date.

    Changes sharing one start date collapse to the largest non-null value. Each change holds
    until the day before the next one; the last one holds up to the latest event date of its
    key. Intervals are expanded to months and joined on (key, month), then the day test picks
    the single interval that contains the date. Events without a change keep null values.
    """
    points = (
        changes.filter(F.col(key).isNotNull() & F.col(start).isNotNull())
        .groupBy(key, start)
        .agg(F.max(value).alias(value))
    )
    # Upper bound for the open last interval of each key: its latest event month.
    horizon = (
        events.filter(F.col(event_date).isNotNull())
        .groupBy(key)
        .agg(F.max(event_date).alias("_last_event"))
    )
    order = Window.partitionBy(key).orderBy(start)
    intervals = (
        points.join(horizon, key, "inner")
        .withColumn("_next", F.lead(start).over(order))
        .withColumn("_end", F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_last_event")))
    )
    expanded = expand_months(intervals, start, "_end", "_month").select(
        key, "_month", F.col(start).alias(start_out), F.col("_end"), F.col(value).alias("_value")
    )
    tagged = events.withColumn("_month", month_start(event_date))
    e, x = tagged.alias("e"), expanded.alias("x")
    condition = (
        (F.col(f"e.{key}") == F.col(f"x.{key}"))
        & (F.col("e._month") == F.col("x._month"))
        & (F.col(f"x.{start_out}") <= F.col(f"e.{event_date}"))
        & (F.col(f"e.{event_date}") <= F.col("x._end"))
    )
    # Intervals of one key are disjoint, so each event matches at most one of them.
    return e.join(x, condition, "left").select(
        "e.*", F.col("x._value").alias(value), F.col(f"x.{start_out}").alias(start_out)
    ).drop("_month")
