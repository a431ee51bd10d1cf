"""Binary files as rows: ``binaryFile`` scans give ``(path, content)``, one file per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_files(spark: SparkSession, folder: str, glob: str, recursive: bool = False) -> DataFrame:
    """Files under a folder whose names match the glob, as (path, content) rows."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(folder)
        .select("path", "content")
    )
