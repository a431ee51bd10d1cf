"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered over the whole table in the order of their ids. A keyed Feistel network permutes
the numbers 0 to n - 1; numbers that it maps beyond n - 1 walk on along their cycle until they
are in range. The permuted number alone gives the shard (its remainder) and the slot in it (its
quotient), so a row's place can be computed without any table of places, and shards differ by one
row at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffwise.llm.storage import stored

ROUNDS = 4


def feistel(number: Column, side: int, seed: int) -> Column:
    """Keyed permutation of 0 to side² - 1: each round adds a hash of one half to the other, modulo side."""
    left, right = F.floor(number / side), F.pmod(number, F.lit(side).cast("long"))
    for step in range(ROUNDS):
        mixed = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(step)), F.lit(side).cast("long")), F.lit(side).cast("long"))
        left, right = right, mixed
    return left * side + right


def _permute_once(rows: DataFrame, column: str, n: int, side: int, seed: int) -> DataFrame:
    """Apply the network to the numbers that are still out of range."""
    return rows.withColumn(column, F.when(F.col(column) >= n, feistel(F.col(column), side, seed)).otherwise(F.col(column)))


def walk_length(spark: SparkSession, n: int, side: int, seed: int) -> int:
    """How often the longest walk over numbers beyond n - 1 applies the network before it is in range.

    There are fewer than 2 * side such numbers, about twice the square root of n. Some may form cycles
    of their own, which no row ever enters; once only those are left, no further step changes their count.
    """
    beyond, steps = spark.range(n, side * side).toDF("number"), 0
    left = side * side - n
    while left:
        beyond = stored(_permute_once(beyond, "number", n, side, seed).filter(F.col("number") >= n), "cycle-walk")
        before, left = left, beyond.count()
        if left == before:
            break
        steps += 1
    return steps


def numbered(rows: DataFrame, order: list[str], number: str) -> DataFrame:
    """Rows with their position, from 0, in the order of the given columns over the whole table.

    Each range of the order is sorted and counted by its own task; the counts, one for each range,
    give the ranges' first positions.
    """
    placed = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()),
        "numbered-rows",
    )
    part = F.shiftright("_at", 33)
    first, total = [], 0
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        first += [F.lit(row["part"]), F.lit(total).cast("long")]
        total += row["count"]
    offset = F.create_map(*first)[part] if first else F.lit(0).cast("long")
    return placed.withColumn(number, offset + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).drop("_at")


def shuffled_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """The rows with shard (0 to shards - 1) and slot (gapless from 0 in each shard).

    The same rows, seed and shard count give the same places however the table is partitioned, as
    long as ``order`` tells its rows apart; rows equal in all of ``order`` may swap places. Nulls
    come first in the order. An empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    with_number = numbered(rows, order, "_number")
    n = with_number.count()
    side = max(1, math.isqrt(max(n - 1, 0)) + 1)
    # One application for every row, then the walk of those that it maps out of range.
    placed = with_number.withColumn("_number", feistel(F.col("_number"), side, seed))
    for _ in range(walk_length(rows.sparkSession, n, side, seed)):
        placed = _permute_once(placed, "_number", n, side, seed)
    return placed.select(
        *rows.columns,
        F.pmod("_number", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_number") / shards).alias("slot"),
    )
