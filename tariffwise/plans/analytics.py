"""Market analytics over staged sales, comparison rows and monthly district data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffwise.config import DistrictGrid, SupplierSegment
from tariffwise.functions.dates import calendar_year, month_start
from tariffwise.functions.numbers import nan_to_null, safe_ratio
from tariffwise.functions.text import contains_ignore_case, map_values
from tariffwise.operators.intervals import asof_lookup
from tariffwise.operators.measures import clean_sum, weighted_mean
from tariffwise.operators.ranking import top_k_per_group
from tariffwise.plans.models import supplier_sales
from tariffwise.plans.reports import status_of

# Size of the distinct-count sketch (log2 of its buckets): about 1.6% relative error once it
# leaves its exact list mode, so a 10% miss is six deviations away.
DISTINCT_SKETCH_LG_K = 12
# Rank accuracy of the quantile sketch: positions are off by at most n / accuracy.
QUANTILE_ACCURACY = 10000


def market_overview_by_state(sales: DataFrame) -> DataFrame:
    """Revenue, sales, customers and average price per year, state and customer tier, all rows counted."""
    grouped = sales.groupBy("year", "state", "customer_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        clean_sum("revenue").alias("revenue"),
        clean_sum("sales_kwh").alias("sales_kwh"),
        clean_sum("customers").alias("customers"),
    )
    return grouped.withColumn("avg_rate", safe_ratio("revenue", "sales_kwh"))


def approx_distinct_suppliers(sales: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct supplier numbers per year and state.

    A HyperLogLog sketch per group is built on the map side and merged, so memory per group
    is fixed whatever the data size; small groups are counted exactly by the sketch's list mode.
    """
    return sales.groupBy("year", "state").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("utility_number", lg_k)).cast("double").alias("approx_suppliers")
    )


def approx_rate_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """10th, 50th and 90th percentile of residential unit prices per year and state, from a sketch."""
    revenue = nan_to_null(F.col("revenue"))
    sales_kwh = nan_to_null(F.col("sales_kwh"))
    priced = sales.filter(
        (F.col("customer_type") == "RESIDENTIAL") & (revenue > 0) & (sales_kwh > 0)
    ).withColumn("rate", revenue / sales_kwh)
    q = F.percentile_approx("rate", [0.1, 0.5, 0.9], accuracy)
    return (
        priced.groupBy("year", "state")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("year", "state", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def supplier_rate_history(comparison: DataFrame) -> DataFrame:
    """Each supplier's yearly unit price per grid operator and its change from the year before."""
    yearly = comparison.groupBy("utility_name", "grid_operator", "year").agg(
        F.sum("revenue").alias("revenue"), F.sum("sales_kwh").alias("sales_kwh")
    )
    yearly = yearly.withColumn("kwh_rate", safe_ratio("revenue", "sales_kwh"))
    # One row per year and supplier series: each window partition is a short yearly history.
    w = Window.partitionBy("utility_name", "grid_operator").orderBy("year")
    previous_year = F.lag("year").over(w)
    prev_rate = F.when(previous_year == F.col("year") - 1, F.lag("kwh_rate").over(w))
    return (
        yearly.withColumn("prev_rate", prev_rate)
        .withColumn("rate_change", F.col("kwh_rate") - F.col("prev_rate"))
        .select("utility_name", "grid_operator", "year", "revenue", "sales_kwh", "kwh_rate", "prev_rate", "rate_change")
    )


def cumulative_excess_cost(comparison: DataFrame) -> DataFrame:
    """Each supplier's excess cost per year and the running total over its years so far."""
    yearly = comparison.groupBy("utility_name", "year").agg(F.sum("res_cost_variance").alias("variance"))
    w = Window.partitionBy("utility_name").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.withColumn("cumulative_variance", F.sum("variance").over(w))


def excess_cost_by_grid_operator(comparison: DataFrame) -> DataFrame:
    """Excess cost, kWh and benchmark per year and grid operator."""
    return comparison.groupBy("year", "grid_operator").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("res_cost_variance").alias("variance"),
        F.sum("sales_kwh").alias("sales_kwh"),
        F.max("weighted_standard_offer").alias("weighted_standard_offer"),
    )


def top_suppliers_by_year(
    sales: DataFrame, k: int = 5, segment: SupplierSegment = SupplierSegment()
) -> DataFrame:
    """The k competitive suppliers with the most residential kWh in each year."""
    per_supplier = (
        supplier_sales(sales, segment)
        .groupBy("year", "utility_name")
        .agg(F.sum("sales_kwh").alias("sales_kwh"))
        .filter(F.col("sales_kwh").isNotNull())
    )
    top = top_k_per_group(
        per_supplier, ["year"], [F.col("sales_kwh").desc(), F.col("utility_name").asc()], k, "rank"
    )
    return top.select("year", F.col("rank").cast("int").alias("rank"), "utility_name", "sales_kwh")


def supplier_classification_by_year(comparison: DataFrame) -> DataFrame:
    """Whether each supplier charged above or below the default rate in each year."""
    yearly = comparison.groupBy("year", "utility_name").agg(F.sum("res_cost_variance").alias("variance"))
    return yearly.withColumn("status", status_of("variance"))


def excess_cost_per_customer_by_supplier(comparison: DataFrame) -> DataFrame:
    """Each supplier's total excess cost over the customers it served in all compared years."""
    totals = comparison.groupBy("utility_name").agg(
        F.sum("res_cost_variance").alias("variance"), F.sum("customers").alias("customers")
    )
    return totals.withColumn("cost_per_customer", safe_ratio("variance", "customers"))


def benchmark_by_district_year(load_rates: DataFrame, grid: DistrictGrid = DistrictGrid()) -> DataFrame:
    """The benchmark rule at district grain: load-weighted yearly default rate per district."""
    return load_rates.groupBy(calendar_year("month").alias("year"), F.col("utility")).agg(
        weighted_mean("std_offer_rate", "small_load_daily_kwh").alias("weighted_rate")
    ).select("year", "utility", map_values("utility", grid.operators, grid.default).alias("grid_operator"), "weighted_rate")


def customer_migration_share(customers: DataFrame) -> DataFrame:
    """Monthly share of customers served by competitive providers per district and class."""
    monthly = (
        customers.filter(F.col("date").isNotNull())
        .groupBy("utility", month_start("date").alias("month"), "customer_class")
        .agg(F.sum("cep_customers").alias("cep_customers"), F.sum("total_customers").alias("total_customers"))
    )
    return monthly.withColumn("cep_share", safe_ratio("cep_customers", "total_customers"))


def load_migration_share(load: DataFrame) -> DataFrame:
    """Yearly share of load served by competitive providers per district and class."""
    yearly = (
        load.filter(F.col("date").isNotNull())
        .groupBy("utility", calendar_year("date", "int").alias("year"), "customer_class")
        .agg(
            F.sum("cep_load_mwh").alias("cep_load_mwh"),
            F.sum("total_class_load_mwh").alias("total_class_load_mwh"),
        )
    )
    return yearly.withColumn("cep_share", safe_ratio("cep_load_mwh", "total_class_load_mwh"))


def load_per_customer(load: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly kWh per customer by district and class; both tables are summed before they meet."""
    keys = ["utility", "month", "customer_class"]
    load_m = (
        load.filter(F.col("date").isNotNull())
        .groupBy("utility", month_start("date").alias("month"), "customer_class")
        .agg(F.sum("total_class_load_mwh").alias("total_class_load_mwh"))
    )
    cust_m = (
        customers.filter(F.col("date").isNotNull())
        .groupBy("utility", month_start("date").alias("month"), "customer_class")
        .agg(F.sum("total_customers").alias("total_customers"))
    )
    joined = load_m.join(cust_m, keys, "inner")
    return joined.withColumn(
        "kwh_per_customer", safe_ratio(F.col("total_class_load_mwh") * 1000.0, F.col("total_customers"))
    )


def load_rate_asof(load: DataFrame, changes: DataFrame) -> DataFrame:
    """Every dated load row with the default rate in effect on its date (as-of lookup at day grain)."""
    events = load.filter(F.col("date").isNotNull()).select("date", "utility", "customer_class", "cep_load_mwh")
    return asof_lookup(events, changes, "utility", "date", "start_date", "std_offer_rate", "rate_start_date").select(
        "date", "utility", "customer_class", "cep_load_mwh", "std_offer_rate", "rate_start_date"
    )


__all__ = [
    "approx_distinct_suppliers",
    "approx_rate_quantiles",
    "benchmark_by_district_year",
    "cumulative_excess_cost",
    "customer_migration_share",
    "excess_cost_by_grid_operator",
    "excess_cost_per_customer_by_supplier",
    "load_migration_share",
    "load_per_customer",
    "load_rate_asof",
    "market_overview_by_state",
    "supplier_classification_by_year",
    "supplier_rate_history",
    "top_suppliers_by_year",
]


def excess_cost_by_supplier_and_grid_operator(comparison: DataFrame) -> DataFrame:
    """Each supplier's rows, revenue, kWh, unit price and excess cost per grid operator, over all years."""
    totals = comparison.groupBy("utility_name", "grid_operator").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("year").alias("years"),
        F.sum("revenue").alias("revenue"),
        F.sum("sales_kwh").alias("sales_kwh"),
        F.sum("res_cost_variance").alias("variance"),
    )
    return totals.withColumn("kwh_rate", safe_ratio("revenue", "sales_kwh")).select(
        "utility_name", "grid_operator", "row_count", "years", "revenue", "sales_kwh", "kwh_rate", "variance"
    )


def supplier_price_spread(comparison: DataFrame) -> DataFrame:
    """Per year and grid operator: how suppliers' own yearly prices spread around the benchmark.

    A supplier's price is its revenue over its kWh in that year and grid; suppliers_above counts
    those priced above the benchmark.
    """
    per_supplier = comparison.groupBy("year", "grid_operator", "utility_name").agg(
        safe_ratio(F.sum("revenue"), F.sum("sales_kwh")).alias("price"),
        F.max("weighted_standard_offer").alias("benchmark"),
    )
    return per_supplier.groupBy("year", "grid_operator").agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.count(F.when(F.col("price") > F.col("benchmark"), F.lit(1))).alias("suppliers_above"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max("benchmark").alias("benchmark"),
    )


def benchmark_weight_sensitivity(monthly_weighted: DataFrame, load: DataFrame) -> DataFrame:
    """The yearly benchmark under its own rule (weights: small-class competitive load) beside the
    same rule weighted by all small-class load, and their difference.

    Load is summed per (district, month) for both weights in one pass before it meets the
    rate months; ``monthly_weighted`` may carry a ``_copies`` count per rate row.
    """
    small = F.col("customer_class") == "SMALL"
    totals = (
        load.filter(F.col("date").isNotNull())
        .groupBy("utility", month_start("date").alias("month"))
        .agg(
            F.sum(F.when(small, F.col("cep_load_mwh") * 1000.0)).alias("_cep"),
            F.sum(F.when(small, F.col("total_class_load_mwh") * 1000.0)).alias("_total"),
        )
    )
    copies = F.col("_copies") if "_copies" in monthly_weighted.columns else F.lit(1)
    pairs = monthly_weighted.join(totals, ["utility", "month"], "inner").select(
        "month",
        "grid_operator",
        "std_offer_rate",
        (F.col("_cep") * copies).alias("_cep"),
        (F.col("_total") * copies).alias("_total"),
    )
    grouped = pairs.groupBy(calendar_year("month").alias("year"), "grid_operator").agg(
        weighted_mean("std_offer_rate", "_cep").alias("weighted_standard_offer"),
        weighted_mean("std_offer_rate", "_total").alias("total_load_weighted"),
    )
    return grouped.withColumn("difference", F.col("total_load_weighted") - F.col("weighted_standard_offer"))


def supplier_entries_and_exits(suppliers: DataFrame) -> DataFrame:
    """Suppliers that started or stopped selling to households, per year.

    An entry in year y: kWh rows in y and none in y - 1, counted only when y - 1 is a year of
    the data. An exit in year y: rows in y - 1 and none in y, counted only when y is a year of
    the data. sales_kwh is the supplier's kWh in y for an entry and in y - 1 for an exit.
    Names are compared exactly; all operations are joins on (name, year) and on the years present.
    """
    per_year = suppliers.groupBy("utility_name", "year").agg(F.sum("sales_kwh").alias("sales_kwh"))
    years = per_year.select("year").distinct()
    current = per_year.withColumn("_here", F.lit(True))
    previous = per_year.select(
        "utility_name",
        (F.col("year") + 1).alias("year"),
        F.col("sales_kwh").alias("_prev_kwh"),
        F.lit(True).alias("_before"),
    )
    both = current.join(previous, ["utility_name", "year"], "full_outer")
    entries = (
        both.filter(F.col("_here") & F.col("_before").isNull())
        .join(years.select((F.col("year") + 1).alias("year")), "year", "left_semi")
        .select("year", "utility_name", F.lit("entry").alias("event"), "sales_kwh")
    )
    exits = (
        both.filter(F.col("_before") & F.col("_here").isNull())
        .join(years, "year", "left_semi")
        .select("year", "utility_name", F.lit("exit").alias("event"), F.col("_prev_kwh").alias("sales_kwh"))
    )
    return entries.unionByName(exits)


def choice_premium_by_state(sales: DataFrame) -> DataFrame:
    """What households with a competitive supplier paid per year and state beyond the utilities' bundled price.

    Energy from a retail marketer plus delivery is set against bundled service. Years and states
    that lack one of the three have no row.
    """
    revenue, kwh = nan_to_null(F.col("revenue")), nan_to_null(F.col("sales_kwh"))
    infinite = F.lit(float("inf"))
    priced = sales.filter(
        (F.col("customer_type") == "RESIDENTIAL")
        & F.col("state").isNotNull()
        & (revenue > 0) & (revenue < infinite) & (kwh > 0) & (kwh < infinite)
    )
    parts = {
        "energy": (F.col("service_type") == "Energy") & contains_ignore_case("ownership", "retail"),
        "delivery": F.col("service_type") == "Delivery",
        "bundled": F.col("service_type") == "Bundled",
    }
    sums = [F.sum(F.when(test, F.col(c))).alias(f"{part}_{c}") for part, test in parts.items() for c in ("revenue", "sales_kwh")]
    rate = {part: F.col(f"{part}_revenue") / F.col(f"{part}_sales_kwh") for part in parts}
    found = priced.groupBy("year", "state").agg(*sums).dropna()
    return found.select(
        "year",
        "state",
        *[rate[part].alias(f"{part}_rate") for part in parts],
        F.col("energy_sales_kwh").alias("choice_kwh"),
        ((rate["energy"] + rate["delivery"] - rate["bundled"]) * F.col("energy_sales_kwh")).alias("excess_cost"),
    )


def migration_during_rates(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """For each change of a district's default rate, the share of small customers with a competitive
    supplier just before it and just before the next change.

    Of several rates on one date the largest counts; a date with the rate of the one before is no
    change. After the last change, the district's latest month counts.
    """
    # Windows hold one row per day of a district at most.
    in_order = Window.partitionBy("utility").orderBy("start_date")
    dated = changes.dropna(subset=["utility", "start_date", "std_offer_rate"]).groupBy("utility", "start_date")
    dated = dated.agg(F.max("std_offer_rate").alias("new_rate")).withColumn("old_rate", F.lag("new_rate").over(in_order))
    changed = dated.filter("old_rate <> new_rate").withColumn("next_change", F.lead("start_date").over(in_order))

    shares = customer_migration_share(customers).filter("customer_class = 'SMALL'").select("utility", "month", "cep_share")
    latest = shares.groupBy("utility").agg(F.max("month").alias("latest_month"))
    month_before = lambda c: F.add_months(month_start(c), -1)
    spans = changed.join(latest, "utility", "left").select(
        "utility", "start_date", "old_rate", "new_rate",
        month_before("start_date").alias("before"),
        F.coalesce(month_before("next_change"), F.col("latest_month")).alias("after"),
    )
    for side in ("before", "after"):
        there = shares.select("utility", F.col("month").alias(side), F.col("cep_share").alias(f"share_{side}"))
        spans = spans.join(there, ["utility", side], "left")
    return spans.select(
        "utility", "start_date", "old_rate", "new_rate", "share_before", "share_after",
        (F.col("share_after") - F.col("share_before")).alias("moved"),
    )
