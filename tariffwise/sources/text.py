"""Saved text files, one per row, to the lines they hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_lines(content: Column) -> Column:
    """The lines of a text, without their LF or CRLF ends and a leading byte-order mark."""
    return F.split(F.regexp_replace(content, "^\ufeff", ""), "\r?\n")


def tab_separated_lines(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(path, line_no, malformed, *columns) for each line of (path, content) files.

    The first line of a file names its columns, in any order; one that it doesn't name is null, and
    so are empty fields. Lines count from 1 for the header. Empty lines and later lines that start
    with # give nothing. A line with more or fewer fields than the header is malformed, and its
    columns are null.
    """
    lines = files.select("path", text_lines(F.col("content")).alias("lines"))
    names = F.split(F.get("lines", F.lit(0)), "\t")
    rows = lines.select("path", names.alias("names"), F.posexplode("lines").alias("at", "line"))
    rows = rows.filter("at > 0 AND line <> '' AND NOT startswith(line, '#')").withColumn("fields", F.split("line", "\t"))
    malformed = F.size("fields") != F.size("names")
    field = lambda name: F.get("fields", F.array_position("names", name).cast("int") - 1)
    wanted = [F.when(~malformed & (field(name) != ""), field(name)).alias(name) for name in columns]
    return rows.select("path", (F.col("at") + 1).cast("bigint").alias("line_no"), malformed.alias("malformed"), *wanted)
