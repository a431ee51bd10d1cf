"""Delimited text readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATE_SCHEDULE_SCHEMA = "start_date string, utility string, std_offer_rate double"


def read_rate_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Rate schedule CSV with a header row. A malformed date fails any read, whichever columns it wants."""
    rows = (
        spark.read.schema(RATE_SCHEDULE_SCHEMA)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .csv(path)
    )
    text = F.col("start_date")
    date = F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")
    malformed = F.raise_error(F.concat(F.lit("malformed start_date: "), text)).cast("boolean")
    # A filter is evaluated even where the column is pruned.
    return rows.filter(F.when(text.isNull() | date.isNotNull(), True).otherwise(malformed)).withColumn("start_date", date)


def read_tsv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Tab-separated text with a header row, all columns as strings, optionally projected."""
    df = spark.read.option("header", "true").option("sep", "\t").csv(path)
    return df.select(*columns) if columns else df
