"""Launch event log to dated events with a reduced-cardinality state and vehicle family."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwise.config import LaunchLogRules
from tariffwise.functions.text import bucket_other, clean_text, map_values
from tariffwise.sources.text import tab_separated_lines

# First characters of a launch date: year, month abbreviation, space-padded day ('1962 Mar  4').
DAY_PREFIX = r"^[0-9]{4} [A-Za-z]{3} [ 0-9][0-9]$"


def launch_date(c, rules: LaunchLogRules = LaunchLogRules()):
    """Date from the first characters of a launch date; null when they are not a full day."""
    head = F.substring(F.col(c), 1, rules.date_prefix_length)
    return F.when(head.rlike(DAY_PREFIX), F.try_to_date(F.regexp_replace(head, " +", " "), "yyyy MMM d"))


def family_lookup(families: DataFrame) -> DataFrame:
    """Vehicle name to family; for a repeated name the line with the largest number wins."""
    return families.groupBy("vehicle_name").agg(
        clean_text(F.max_by("family", "line_no")).alias("family")
    )


def _event_columns(rules: LaunchLogRules) -> list[Column]:
    """Short state name, state as written, and short family of a log row joined with its family."""
    return [
        map_values("state_code", rules.state_names, rules.other).alias("state"),
        F.col("state_code").alias("state_id"),
        bucket_other("family", rules.families, rules.other).alias("family"),
    ]


def launch_log_lines(files: DataFrame, families: DataFrame, rules: LaunchLogRules = LaunchLogRules()) -> DataFrame:
    """Every line of launch logs saved as tab-separated text: an event, or the problem why it is none.

    A line with more or fewer fields than its header is malformed and gives no values; one without a
    full date keeps the others.
    """
    logs = files.filter(F.col("path").endswith(rules.log_name))
    rows = tab_separated_lines(logs, rules.log_columns).toDF("path", "line_no", "malformed", "launch_date", "state_code", "vehicle_name")
    joined = rows.withColumn("date", launch_date("launch_date", rules)).join(family_lookup(families), "vehicle_name", "left")
    values = joined.select("path", "line_no", "malformed", "date", *_event_columns(rules))
    sound = [F.when(~F.col("malformed"), F.col(c)).alias(c) for c in ("state", "state_id", "family")]
    problem = F.when(F.col("malformed"), "malformed").when(F.col("date").isNull(), "no_date")
    return values.select("path", "line_no", "date", *sound, problem.alias("problem"))


def normalize_launch_log(log: DataFrame, families: DataFrame, rules: LaunchLogRules = LaunchLogRules()) -> DataFrame:
    """Dated events with state names and families reduced to a short list; undated rows are dropped."""
    lookup = family_lookup(families)
    dated = log.withColumn("date", launch_date("launch_date", rules)).filter(F.col("date").isNotNull())
    joined = dated.join(lookup, "vehicle_name", "left")
    return joined.select("log_id", "date", *_event_columns(rules))
