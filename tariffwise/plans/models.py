"""The five models of the comparison.

    supplier_sales       staged sales -> competitive household sales with a unit price
    monthly_rates        rate changes -> one rate per district and month it touches
    monthly_load_rates   monthly rates + district load -> competitive load per month, district, rate
    annual_benchmark     -> load-weighted default rate per year and grid operator
    rate_comparison      supplier sales + benchmark -> excess cost per sales row

Joins and shuffles: monthly load is summed per (district, month) before it meets the
rates, so the join sees one row per district-month; the benchmark has at most one row per
(year, grid operator) and grid operators come from a short fixed map, so it is broadcast
to the supplier rows, which are never shuffled for the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwise.config import DEFAULT_AS_OF, DistrictGrid, SupplierSegment
from tariffwise.functions.dates import calendar_year, month_start
from tariffwise.functions.numbers import cost_variance, nan_to_null, safe_ratio, scale_units
from tariffwise.functions.text import contains_ignore_case, default_value, map_values, starts_with_any
from tariffwise.operators.intervals import COPIES, expand_months, replicate, weighted_validity_intervals
from tariffwise.operators.measures import sum_where, weighted_mean

COMPARISON_COLUMNS = (
    "year",
    "utility_name",
    "grid_operator",
    "revenue",
    "customers",
    "sales_kwh",
    "kwh_rate",
    "weighted_standard_offer",
    "res_cost_variance",
)


def segment_rules(segment: SupplierSegment = SupplierSegment()) -> dict[str, Column]:
    """What a row of the segment meets, by the column tested: exact state, customer type and service
    type (these reach the Parquet scan as pushed filters), ownership containing the marketer text in
    any case, positive revenue (NaN and null fail)."""
    return {
        "state": F.col("state") == segment.state,
        "ownership": contains_ignore_case("ownership", segment.ownership_contains),
        "customer_type": F.col("customer_type") == segment.customer_type,
        "service_type": F.col("service_type") == segment.service_type,
        "revenue": nan_to_null(F.col("revenue")) > 0,
    }


def select_segment(sales: DataFrame, segment: SupplierSegment = SupplierSegment()) -> DataFrame:
    """Rows that meet all rules of the segment."""
    return sales.filter(reduce(Column.__and__, segment_rules(segment).values()))


def name_kept(column: str, contains: tuple[str, ...], prefixes: tuple[str, ...]) -> Column:
    """Whether a name neither contains nor starts with any listed text, ignoring case; false for null."""
    name = F.col(column)
    keep = name.isNotNull()
    for text in contains:
        keep = keep & ~contains_ignore_case(name, text)
    return keep & ~starts_with_any(name, prefixes)


def exclude_names(
    df: DataFrame, column: str, contains: tuple[str, ...], prefixes: tuple[str, ...]
) -> DataFrame:
    """Drop rows whose name contains or starts with any listed text, ignoring case; null names go too."""
    return df.filter(name_kept(column, contains, prefixes))


def supplier_sales(
    sales: DataFrame, segment: SupplierSegment = SupplierSegment(), carried: Sequence[str] = ()
) -> DataFrame:
    """Residential energy sales of competitive suppliers in the segment, with each row's unit price.

    Standard offer providers are removed by name. Nothing is aggregated; a missing balancing
    authority counts as the default grid operator. ``carried`` columns are passed on as they are.
    """
    kept = exclude_names(
        select_segment(sales, segment), "utility_name", segment.excluded_contains, segment.excluded_prefixes
    )
    revenue_col = nan_to_null(F.col("revenue"))
    sales_col = nan_to_null(F.col("sales_kwh"))
    return kept.select(
        F.col("year").cast("bigint").alias("year"),
        F.col("utility_name"),
        default_value("ba_code", segment.default_grid_operator).alias("grid_operator"),
        revenue_col.alias("revenue"),
        sales_col.alias("sales_kwh"),
        nan_to_null(F.col("customers")).alias("customers"),
        safe_ratio(revenue_col, sales_col).alias("kwh_rate"),
        *carried,
    )


def rate_validity_intervals(changes: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each rate change with the date range it holds: to the day before the district's next change,
    or to ``as_of`` for the last one."""
    return replicate(rate_intervals_weighted(changes, as_of)).select("utility", "start_date", "end_date", "std_offer_rate")


def rate_intervals_weighted(changes: DataFrame, as_of: dt.date) -> DataFrame:
    """rate_validity_intervals in weighted form: each distinct row once, with its number of copies in ``_copies``."""
    return weighted_validity_intervals(
        changes.select("start_date", "utility", "std_offer_rate"), ["utility"], "start_date", "std_offer_rate", as_of
    )


def monthly_rates(
    changes: DataFrame, as_of: dt.date = DEFAULT_AS_OF, grid: DistrictGrid = DistrictGrid()
) -> DataFrame:
    """One row per rate interval and calendar month it touches, with the district's grid operator.

    A mid-month change puts that month under both rates; repeated changes repeat rows.
    """
    return replicate(monthly_rates_weighted(changes, as_of, grid))


def monthly_rates_weighted(
    changes: DataFrame, as_of: dt.date = DEFAULT_AS_OF, grid: DistrictGrid = DistrictGrid()
) -> DataFrame:
    """monthly_rates in weighted form: each distinct row once, with its number of copies in ``_copies``."""
    intervals = rate_intervals_weighted(changes, as_of)
    return expand_months(intervals, "start_date", "end_date").select(
        "utility",
        map_values("utility", grid.operators, grid.default).alias("grid_operator"),
        "month",
        "std_offer_rate",
        COPIES,
    )


def monthly_load_totals(load: DataFrame) -> DataFrame:
    """Competitive load per district and month in kWh, split by class; the join input of the load side."""
    kwh = scale_units("cep_load_mwh", 1000.0)
    return (
        load.filter(F.col("date").isNotNull())
        .groupBy(F.col("utility"), month_start("date").alias("month"))
        .agg(
            sum_where(kwh, F.col("customer_class") == "SMALL").alias("small_kwh"),
            sum_where(kwh, F.col("customer_class") == "MEDIUM").alias("medium_kwh"),
        )
    )


def monthly_load_rates(monthly: DataFrame, load: DataFrame) -> DataFrame:
    """Small and medium competitive load per (month, grid operator, district, rate).

    Every (rate row, load row) pair of a district-month counts, so a load month under two
    identical rate rows counts twice. Summing load per district-month first gives the same
    sums with one row per district-month entering the join. ``monthly`` may be in weighted
    form (a ``_copies`` column), which counts each row that many times.
    """
    totals = monthly_load_totals(load)
    copies = F.col(COPIES) if COPIES in monthly.columns else F.lit(1)
    return (
        monthly.join(totals, ["utility", "month"], "inner")
        .groupBy("month", "grid_operator", "utility", "std_offer_rate")
        .agg(
            F.sum(F.col("small_kwh") * copies).alias("small_load_daily_kwh"),
            F.sum(F.col("medium_kwh") * copies).alias("medium_load_daily_kwh"),
        )
    )


def annual_benchmark(load_rates: DataFrame) -> DataFrame:
    """Default rate per (year, grid operator), each month's rate weighted by small-class competitive load."""
    return load_rates.groupBy(
        calendar_year("month").alias("year"), F.col("grid_operator")
    ).agg(weighted_mean("std_offer_rate", "small_load_daily_kwh").alias("weighted_standard_offer"))


def rate_comparison(suppliers: DataFrame, benchmark: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Each supplier sales row against its year's benchmark: excess cost in dollars.

    Inner join: rows whose (year, grid operator) has no benchmark row drop out. The
    benchmark side is bounded by years x grid operators, so it is broadcast.
    """
    joined = suppliers.join(F.broadcast(benchmark), ["grid_operator", "year"], "inner")
    return joined.select(
        "year",
        "utility_name",
        "grid_operator",
        "revenue",
        "customers",
        "sales_kwh",
        "kwh_rate",
        "weighted_standard_offer",
        cost_variance("kwh_rate", "weighted_standard_offer", "sales_kwh").alias("res_cost_variance"),
        *carried,
    )


def comparison_from_inputs(
    sales: DataFrame,
    changes: DataFrame,
    load: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    segment: SupplierSegment = SupplierSegment(),
    grid: DistrictGrid = DistrictGrid(),
) -> DataFrame:
    """All five models composed into one plan."""
    benchmark = annual_benchmark(monthly_load_rates(monthly_rates_weighted(changes, as_of, grid), load))
    return rate_comparison(supplier_sales(sales, segment), benchmark)
