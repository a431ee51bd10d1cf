"""Saved versions of the hand-kept rate schedule: which are sound, and what changed between them.

A version is a CSV file named after the day on which it was saved. One with another header or a
start date that is no date is rejected whole, since the rest of it can't be trusted either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffwise.sources.text import text_lines

HEADER = "start_date,utility,std_offer_rate"
NAME = r"/standard_offer_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def schedule_versions(files: DataFrame) -> DataFrame:
    """(path, saved_on, accepted, entries) of the schedule's versions among (path, content) files.

    entries holds the lines in their order, repeats kept, as start_date, utility and std_offer_rate.
    """
    versions = files.withColumn("saved_on", F.try_to_date(F.regexp_extract("path", NAME, 1), "yyyy-MM-dd")).filter("saved_on IS NOT NULL")
    lines = versions.select("path", "saved_on", text_lines(F.col("content")).alias("lines"))
    parsed = F.transform(
        F.filter(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))), lambda line: F.trim(line) != ""),
        lambda line: F.from_csv(line, F.lit("start_date string, utility string, std_offer_rate double"), {"escape": '"'}),
    )
    date = lambda entry: F.when(entry.start_date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(entry.start_date, "yyyy-MM-dd"))
    header = F.regexp_replace(F.get("lines", F.lit(0)), '"', "") == HEADER
    rows = lines.select("path", "saved_on", header.alias("named"), parsed.alias("parsed"))
    dated = F.forall("parsed", lambda entry: entry.start_date.isNull() | date(entry).isNotNull())
    entries = F.transform("parsed", lambda e: F.struct(date(e).alias("start_date"), e.utility.alias("utility"), e.std_offer_rate.alias("std_offer_rate")))
    return rows.select("path", "saved_on", (F.col("named") & dated).alias("accepted"), entries.alias("entries"))


def latest_schedule(files: DataFrame) -> DataFrame:
    """All entries of the last accepted version."""
    versions = schedule_versions(files).filter("accepted")
    last = versions.select("saved_on", "path").orderBy(F.desc("saved_on"), F.desc("path")).limit(1)
    return versions.join(last, ["saved_on", "path"], "left_semi").select(F.inline("entries"))


def schedule_edits(files: DataFrame) -> DataFrame:
    """Entries that were added, removed or given another rate from one accepted version to the next.

    An entry is a start date and a district; of several rates the largest counts. Rejected versions
    are listed too, and are passed over in the comparison.
    """
    versions = schedule_versions(files)
    # One row per version, so this window holds file names and no entries.
    order = Window.partitionBy("accepted").orderBy("saved_on", "path")
    steps = versions.filter("accepted").select("accepted", "path", "saved_on").select("path", "saved_on", F.lag("path").over(order).alias("before"))
    steps = steps.filter("before IS NOT NULL")
    entries = versions.filter("accepted").select("path", F.inline("entries"))
    entries = entries.groupBy("path", "start_date", "utility").agg(F.max("std_offer_rate").alias("rate"))
    new = steps.join(entries, "path").select("path", "saved_on", "start_date", "utility", F.col("rate").alias("new_rate"), F.lit(1).alias("is_new"))
    old = steps.join(entries.withColumnRenamed("path", "before"), "before")
    old = old.select("path", "saved_on", "start_date", "utility", F.col("rate").alias("old_rate"), F.lit(1).alias("is_old"))
    both = new.unionByName(old, allowMissingColumns=True).groupBy("path", "saved_on", "utility", "start_date").agg(
        *(F.max(c).alias(c) for c in ("old_rate", "new_rate", "is_old", "is_new"))
    )
    change = F.when(F.col("is_old").isNull(), "added").when(F.col("is_new").isNull(), "removed")
    change = change.when(~F.col("old_rate").eqNullSafe(F.col("new_rate")), "changed")
    edits = both.withColumn("change", change).filter("change IS NOT NULL")
    rejected = versions.filter("NOT coalesce(accepted, false)").select("path", "saved_on", F.lit("rejected").alias("change"))
    columns = ["path", "saved_on", "utility", "start_date", "change", "old_rate", "new_rate"]
    return edits.select(*columns).unionByName(rejected, allowMissingColumns=True)
