"""Checks that make silent behaviour visible: rows the comparison drops, months counted twice,
repeated keys, and rule violations in the staged inputs. Nothing here changes a table; the
rule checks return flagged rows that callers can store as quarantine tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwise.config import DEFAULT_AS_OF, DistrictGrid, PublishedDistricts, SalesKey, SupplierSegment
from tariffwise.functions.dates import calendar_year, month_start
from tariffwise.functions.numbers import safe_ratio, scale_units
from tariffwise.functions.text import contains_ignore_case, default_value, map_values
from tariffwise.operators.intervals import COPIES
from tariffwise.operators.measures import clean_sum, with_group_values
from tariffwise.plans import models

SALES_COLUMNS = (
    "year",
    "utility_number",
    "utility_name",
    "part",
    "service_type",
    "data_type",
    "state",
    "ownership",
    "ba_code",
    "revenue",
    "sales_kwh",
    "customers",
    "customer_type",
    "source_file",
    "loaded_at",
)


def _rules(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose test is true; a null test counts as passed."""
    return F.filter(
        F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in checks]),
        lambda x: x.isNotNull(),
    )


def comparison_funnel(sales: DataFrame, benchmark: DataFrame, segment: SupplierSegment = SupplierSegment()) -> DataFrame:
    """Per year, where the staged sales rows end up: compared, or left out by a rule, the first that they fail.

    Rows that pass all rules of supplier_sales but find no benchmark count as 'no_benchmark'. Rows are
    summed by year, outcome and grid operator first, so only those few sums meet the benchmark.
    """
    rules = models.segment_rules(segment) | {
        "utility_name": models.name_kept("utility_name", segment.excluded_contains, segment.excluded_prefixes)
    }
    failed = F.coalesce(*(F.when(~F.coalesce(rule, F.lit(False)), name) for name, rule in rules.items()))
    operator = F.when(failed.isNull(), default_value("ba_code", segment.default_grid_operator))
    sums = sales.groupBy(F.col("year").cast("bigint").alias("year"), failed.alias("_failed"), operator.alias("grid_operator")).agg(
        F.count("*").alias("_rows"), clean_sum("sales_kwh").alias("_kwh"), clean_sum("revenue").alias("_revenue")
    )
    known = benchmark.select("year", "grid_operator", F.lit("compared").alias("_compared"))
    outcome = F.coalesce("_failed", "_compared", F.lit("no_benchmark"))
    return sums.join(known, ["year", "grid_operator"], "left").groupBy("year", outcome.alias("outcome")).agg(
        F.sum("_rows").alias("row_count"), F.sum("_kwh").alias("sales_kwh"), F.sum("_revenue").alias("revenue")
    )


def survey_against_state_load(
    suppliers: DataFrame, latest_load: DataFrame, grid: DistrictGrid = DistrictGrid()
) -> DataFrame:
    """Household kWh that suppliers report beside the small-class load that the state reports for them.

    One row per year and grid operator found on either side, with the number of months that have load.
    The small class also holds small businesses, so a share above 1 means that the sources disagree.
    """
    survey = suppliers.groupBy("year", "grid_operator").agg(F.sum("sales_kwh").alias("survey_kwh"))
    small = latest_load.filter("customer_class = 'SMALL'")
    load = small.groupBy(
        calendar_year("month").alias("year"), map_values("utility", grid.operators, grid.default).alias("grid_operator")
    ).agg(
        F.sum(scale_units("cep_load_mwh", 1000.0)).alias("load_kwh"),
        F.countDistinct(F.when(F.col("cep_load_mwh").isNotNull(), F.col("month"))).alias("months"),
    )
    return survey.join(load, ["year", "grid_operator"], "full").select(
        "year",
        "grid_operator",
        "survey_kwh",
        "load_kwh",
        F.coalesce("months", F.lit(0)).cast("bigint").alias("months"),
        safe_ratio("survey_kwh", "load_kwh").alias("survey_share"),
    )


def sales_without_benchmark(suppliers: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Supplier sales that the comparison drops because their year and grid operator have no benchmark."""
    keys = benchmark.select("year", "grid_operator")
    missing = suppliers.join(F.broadcast(keys), ["year", "grid_operator"], "left_anti")
    return missing.groupBy("year", "grid_operator").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("sales_kwh").alias("sales_kwh"),
        F.sum("revenue").alias("revenue"),
    )


def unmatched_load_months(load: DataFrame, monthly: DataFrame) -> DataFrame:
    """District months with load but no default rate; the benchmark ignores their load."""
    per_month = (
        load.filter(F.col("date").isNotNull())
        .groupBy("utility", month_start("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("load_rows"), F.sum("cep_load_mwh").alias("cep_load_mwh"))
    )
    rated = monthly.select("utility", "month").distinct()
    return per_month.join(rated, ["utility", "month"], "left_anti")


def rate_change_overlaps(monthly: DataFrame) -> DataFrame:
    """District months under more than one rate row, where the benchmark counts load more than once.

    monthly holds each rate row once, with its number of copies.
    """
    return (
        monthly.groupBy("utility", "month")
        .agg(
            F.sum(COPIES).alias("rate_rows"),
            F.countDistinct("std_offer_rate").alias("distinct_rates"),
            F.min("std_offer_rate").alias("min_rate"),
            F.max("std_offer_rate").alias("max_rate"),
        )
        .filter(F.col("rate_rows") >= 2)
    )


def duplicate_keys(df: DataFrame, key: Sequence[str], all_columns: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with the number of rows and of distinct whole rows.

    Two aggregations, both combinable on the map side: whole rows are counted first, then
    keys; a key held by a third of the table never has to fit in one task.
    """
    whole_rows = df.groupBy(*all_columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole_rows.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.filter(F.col("row_count") > 1)


def duplicate_sales_keys(sales: DataFrame, key: SalesKey = SalesKey()) -> DataFrame:
    """Values of the declared sales key found on more than one staged sales row."""
    return duplicate_keys(sales.select(*SALES_COLUMNS), key.columns, SALES_COLUMNS)


def validate_rate_schedule(changes: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per rate schedule row and rule it breaks."""
    counted = with_group_values(changes, ["utility", "start_date"], F.count(F.lit(1)).alias("_same_key"))
    same_key = F.col("_same_key")
    both_keys = F.col("utility").isNotNull() & F.col("start_date").isNotNull()
    checks = [
        ("missing_field", F.col("start_date").isNull() | F.col("utility").isNull()),
        ("missing_rate", F.col("std_offer_rate").isNull()),
        ("nonpositive_rate", F.col("std_offer_rate") <= 0),
        ("padded_name", F.col("utility") != F.regexp_replace("utility", r"(?U)^\s+|\s+$", "")),
        ("same_date", both_keys & (same_key > 1)),
        ("future_change", F.col("start_date") > F.lit(as_of).cast("date")),
    ]
    return counted.select(
        "start_date", "utility", "std_offer_rate", F.explode(_rules(checks)).alias("rule")
    )


def load_consistency_check(load: DataFrame) -> DataFrame:
    """One row per monthly load row and rule it breaks."""
    month = month_start("date")
    counted = with_group_values(
        load.withColumn("_month", month), ["utility", "customer_class", "_month"], F.count(F.lit(1)).alias("_same_month")
    )
    same_month = F.col("_same_month")
    cep, total = F.col("cep_load_mwh"), F.col("total_class_load_mwh")
    checks = [
        ("missing_date", F.col("date").isNull()),
        ("missing_value", cep.isNull() | total.isNull()),
        ("negative_value", (cep < 0) | (total < 0)),
        ("competitive_above_total", cep > total),
        ("repeated_month", F.col("date").isNotNull() & (same_month > 1)),
    ]
    return counted.select(
        "date",
        "utility",
        "customer_class",
        "cep_load_mwh",
        "total_class_load_mwh",
        F.explode(_rules(checks)).alias("rule"),
    )


def sales_null_profile(sales: DataFrame) -> DataFrame:
    """Per year, rows lacking values or carrying suspicious ones."""
    revenue, sales_kwh, customers = F.col("revenue"), F.col("sales_kwh"), F.col("customers")

    def rows(test: Column) -> Column:
        return F.count(F.when(test, F.lit(1)))

    def missing(c: Column) -> Column:
        return c.isNull() | F.isnan(c)

    positive_revenue = (revenue > 0) & ~F.isnan(revenue)
    return sales.groupBy("year").agg(
        F.count(F.lit(1)).alias("row_count"),
        rows(missing(revenue)).alias("null_revenue"),
        rows(missing(sales_kwh)).alias("null_sales_kwh"),
        rows(missing(customers)).alias("null_customers"),
        rows(F.isnan(revenue)).alias("nan_revenue"),
        rows(F.col("ba_code").isNull()).alias("null_ba_code"),
        rows(F.col("utility_name").isNull()).alias("null_utility_name"),
        rows((sales_kwh == 0) & positive_revenue).alias("zero_sales_positive_revenue"),
        rows((revenue < 0) & ~F.isnan(revenue)).alias("negative_revenue"),
    )




def rate_schedule_audit(
    published: DataFrame, changes: DataFrame, as_of: dt.date = DEFAULT_AS_OF, districts: PublishedDistricts = PublishedDistricts()
) -> DataFrame:
    """Published default rates per district and date beside the scheduled rate in effect, and how far it is off.

    Pages name districts in their own ways and cut rates to a tenth of a cent, so a scheduled rate
    less than 0.001 above the highest published one agrees with it.
    """
    district = F.coalesce(*[F.when(contains_ignore_case("utility", text), F.lit(name)) for text, name in districts.names])
    ranges = (
        published.filter("std_offer_rate IS NOT NULL")
        .withColumn("district", district)
        .filter("district IS NOT NULL")
        .groupBy("district", "start_date")
        .agg(F.min("std_offer_rate").alias("published_low"), F.max("std_offer_rate").alias("published_high"))
    )
    held = models.rate_intervals_weighted(changes, as_of).select(
        F.col("utility").alias("district"), F.col("start_date").alias("since"), "end_date", F.col("std_offer_rate").alias("scheduled_rate")
    )
    p, h = ranges.alias("p"), held.alias("h")
    includes = (F.col("p.district") == F.col("h.district")) & F.col("p.start_date").between(F.col("h.since"), F.col("h.end_date"))
    scheduled = F.col("scheduled_rate")
    off_by = F.greatest(F.col("published_low") - scheduled, scheduled - F.col("published_high"), F.lit(0.0))
    return p.join(h, includes, "left").select(
        "p.district", "p.start_date", "published_low", "published_high", "scheduled_rate",
        F.when(scheduled.isNotNull(), F.round(off_by, 6)).alias("off_by"),
    )
