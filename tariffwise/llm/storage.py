"""Intermediate tables in the folder that all executors share, bounded samples and batch sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffwise.session import stored

__all__ = ["bound_batches", "hashed_sample", "stored"]

BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Have Python workers receive texts in small batches, which bounds their memory.

    A session that already asks for smaller batches keeps its setting.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def hashed_sample(rows: DataFrame, columns: list[str], most: int) -> DataFrame:
    """All rows if they are ``most`` at most; else about so many, chosen by a hash of the columns.

    Rows should differ in the columns. The same rows are chosen however the table is partitioned.
    """
    count, parts = rows.count(), 1 << 30
    if count <= most:
        return rows
    return rows.filter(F.pmod(F.xxhash64(*columns), F.lit(parts)) < parts * most // count)
