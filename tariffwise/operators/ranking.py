"""Ordering and ranking.

A rank over a whole table needs a total order across partitions. ``global_positions``
range-partitions the rows by the ordering, sorts each partition, and adds to each row's
place inside its partition the number of rows in all earlier partitions. Only the
per-partition counts (one row per partition) meet in one place, never the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffwise.session import checkpoint_dir


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """1-based position of every row in a total order, computed without a single-partition window."""
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # Within a partition the generated id counts up by one per row, in the sorted order.
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_offset_in_part",
        F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33),
    )
    # The ids depend on the physical partitioning, so they are stored once in the shared
    # checkpoint folder; counting and numbering then read the same rows.
    checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded input for this small window.
    before = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_before")
    return (
        tagged.join(F.broadcast(before), "_part")
        .withColumn(out, (F.col("_before") + F.col("_offset_in_part") + 1).cast("int"))
        .drop("_part", "_offset_in_part", "_before")
    )


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, out: str = "rank"
) -> DataFrame:
    """The first k rows of each group in the given order, numbered 1..k.

    The rank filter lets Spark keep only k rows per group on each map task before the
    shuffle, so a hot group sends at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= k)


def order_by_list(c: str, values: Sequence[str]) -> Column:
    """Sort key that puts values in a fixed order; unlisted values go last."""
    return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in values]), F.col(c)), F.lit(len(values) + 1))
