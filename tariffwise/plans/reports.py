"""Reports over the comparison rows: headline figure, yearly premium, supplier ranking, price trends.

Every report is an aggregation of the comparison, so each scans it once and combines partial
sums before any shuffle. Whole-table figures shown beside yearly rows are computed from the
yearly aggregate, whose size is bounded by the number of calendar years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffwise.functions.labels import money_label, range_label
from tariffwise.functions.numbers import safe_ratio
from tariffwise.operators.measures import with_group_values
from tariffwise.operators.ranking import global_positions, order_by_list

ABOVE = "Above standard offer"
BELOW = "Below standard offer"
SUPPLIER_SERIES = "Retail supplier"
BENCHMARK_SERIES = "Standard offer"
# Measures of the single-supplier trend, in display order.
TREND_MEASURES = ("Average standard offer", "Retail supplier average")


def status_of(variance) -> F.Column:
    """Above the default rate when the summed excess cost is positive; otherwise, 0 and null included, below."""
    v = F.col(variance) if isinstance(variance, str) else variance
    return F.when(v > 0, F.lit(ABOVE)).otherwise(F.lit(BELOW))


def headline_total(comparison: DataFrame) -> DataFrame:
    """One row: total excess cost, year range, and their display labels; all null on empty input."""
    totals = comparison.agg(
        F.sum("res_cost_variance").alias("total_variance"),
        F.min("year").cast("int").alias("min_year"),
        F.max("year").cast("int").alias("max_year"),
    )
    return totals.select(
        "total_variance",
        "min_year",
        "max_year",
        money_label("total_variance").alias("total_label"),
        range_label("min_year", "max_year").alias("year_range"),
    )


def _with_whole_table_figures(yearly: DataFrame) -> DataFrame:
    # One row per calendar year: the unpartitioned window sees a bounded number of rows.
    everything = Window.partitionBy()
    return (
        yearly.withColumn("total_variance", F.sum("variance").over(everything))
        .withColumn("min_year", F.min("year").over(everything))
        .withColumn("max_year", F.max("year").over(everything))
        .withColumn("year_range", range_label("min_year", "max_year"))
    )


def annual_premium(comparison: DataFrame) -> DataFrame:
    """Excess cost per year beside the overall total and year range."""
    yearly = comparison.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.sum("res_cost_variance").alias("variance")
    )
    return _with_whole_table_figures(yearly).select(
        "year", "variance", "total_variance", "min_year", "max_year", "year_range"
    )


def annual_customer_impact(comparison: DataFrame) -> DataFrame:
    """Excess cost per year with customers served and excess cost per customer (a ratio of sums)."""
    yearly = comparison.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.sum("res_cost_variance").alias("variance"),
        F.sum("customers").alias("customers"),
    )
    return (
        _with_whole_table_figures(yearly)
        .withColumn("cost_per_customer", safe_ratio("variance", "customers"))
        .select("year", "variance", "customers", "cost_per_customer", "total_variance", "year_range")
    )


def supplier_ranking(comparison: DataFrame) -> DataFrame:
    """Suppliers by total excess cost, largest first, with kWh sold and above/below status."""
    per_supplier = comparison.groupBy(F.col("utility_name").alias("name")).agg(
        F.sum("res_cost_variance").alias("cost_variance"),
        F.sum("sales_kwh").alias("sales_kwh"),
    )
    ranked = global_positions(
        per_supplier, [F.col("cost_variance").desc_nulls_last(), F.col("name").asc()], "position"
    )
    return ranked.select("name", "cost_variance", "sales_kwh", status_of("cost_variance").alias("status"), "position")


def price_trends(comparison: DataFrame, supplier: str | None = None) -> DataFrame:
    """Yearly mean supplier price beside the yearly mean default rate (plain row means).

    A selected supplier restricts only the supplier series. Both series come from one scan.
    """
    selected = F.lit(True) if supplier is None else (F.col("utility_name") == F.lit(supplier))
    yearly = comparison.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.avg(F.when(selected, F.col("kwh_rate"))).alias("supplier_price"),
        F.count(F.when(selected, F.lit(1))).alias("supplier_rows"),
        F.avg("weighted_standard_offer").alias("benchmark_price"),
    )
    series = F.array(
        F.struct(
            F.col("supplier_price").alias("avg_price"),
            F.lit(SUPPLIER_SERIES).alias("category"),
            (F.col("supplier_rows") > 0).alias("present"),
        ),
        F.struct(
            F.col("benchmark_price").alias("avg_price"),
            F.lit(BENCHMARK_SERIES).alias("category"),
            F.lit(True).alias("present"),
        ),
    )
    return (
        yearly.select("year", F.inline(series))
        .filter(F.col("present"))
        .select("year", "avg_price", "category")
    )


def supplier_rate_trend(comparison: DataFrame, supplier: str | None = None) -> DataFrame:
    """One supplier's yearly mean price beside the mean default rate over that supplier's own rows.

    Without a name, the supplier with the most kWh is taken, ties to the smallest name. It is chosen
    from the yearly figures of all suppliers, so the comparison is read once.
    """
    rows = comparison if supplier is None else comparison.filter(F.col("utility_name") == supplier)
    yearly = rows.groupBy("utility_name", F.col("year").cast("int").alias("year")).agg(
        F.avg("weighted_standard_offer").alias("benchmark_mean"),
        F.avg("kwh_rate").alias("supplier_mean"),
        F.sum("sales_kwh").alias("_kwh"),
    )
    if supplier is None:
        years = F.collect_list(F.struct("year", "benchmark_mean", "supplier_mean")).alias("_years")
        suppliers = yearly.groupBy("utility_name").agg(F.sum("_kwh").alias("_kwh"), years).filter("_kwh IS NOT NULL")
        yearly = suppliers.orderBy(F.desc("_kwh"), "utility_name").limit(1).select(F.inline("_years"))
    measures = F.array(
        F.struct(
            F.lit(TREND_MEASURES[0]).alias("measure"),
            F.col("benchmark_mean").alias("value"),
            F.lit(1).alias("sort_order"),
        ),
        F.struct(
            F.lit(TREND_MEASURES[1]).alias("measure"),
            F.col("supplier_mean").alias("value"),
            F.lit(2).alias("sort_order"),
        ),
    )
    return yearly.select("year", F.inline(measures))


def series_endpoints(trends: DataFrame) -> DataFrame:
    """First and last point of each price series, for labelling the lines."""
    return trends.groupBy("category").agg(
        F.min("year").alias("first_year"),
        F.min_by("avg_price", "year").alias("first_price"),
        F.max("year").alias("last_year"),
        F.max_by("avg_price", "year").alias("last_price"),
    )


def sales_measure_totals(comparison: DataFrame) -> DataFrame:
    """Whole-table totals of the comparison measures: row count and plain sums."""
    return comparison.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("revenue").alias("revenue"),
        F.sum("sales_kwh").alias("sales_kwh"),
        F.sum("kwh_rate").alias("kwh_rate"),
        F.sum("weighted_standard_offer").alias("weighted_standard_offer"),
    )


def order_by_variance(ranking: DataFrame) -> DataFrame:
    """Suppliers by descending excess cost (missing last), then name: the display order of the ranking."""
    return ranking.orderBy(F.col("cost_variance").desc_nulls_last(), F.col("name").asc())


def order_by_year(trends: DataFrame) -> DataFrame:
    """Trend rows by ascending year, then series."""
    return trends.orderBy(F.col("year").asc_nulls_last(), F.col("category").asc())


def order_by_measures(trend: DataFrame) -> DataFrame:
    """Single-supplier trend rows by year, benchmark before supplier price."""
    return trend.orderBy(F.col("year").asc(), order_by_list("measure", TREND_MEASURES))


def supplier_kwh_share(comparison: DataFrame) -> DataFrame:
    """Each supplier's share of the year's compared kWh."""
    per_supplier = comparison.groupBy("year", "utility_name").agg(F.sum("sales_kwh").alias("sales_kwh"))
    with_total = with_group_values(per_supplier, ["year"], F.sum("sales_kwh").alias("year_kwh"))
    return with_total.withColumn("kwh_share", safe_ratio(F.col("sales_kwh"), F.col("year_kwh"))).drop("year_kwh")
