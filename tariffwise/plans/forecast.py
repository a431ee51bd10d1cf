"""Forecasts for a year whose load is not yet known.

Load: per district, each future month's small-class competitive load is the mean of the same
calendar month over the whole history, each year counting half as much as the one after it, scaled by how the last twelve months
compare with the twelve before (a seasonal profile times a level ratio). Restated and
repeated rows of a month are averaged first, so a restatement does not count twice.

Benchmark: next year's default rate per grid operator, with each district-month's rate taken
from the schedule (scheduled changes included, the last rate carried forward) and weighted
by the forecast load, the same weighting rule as the yearly benchmark.

Everything is grouped per district: history, profile, level ratio and future months are
aggregations and equi-joins on (district, month) or (district, calendar month).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwise.config import DistrictGrid
from tariffwise.functions.dates import month_start
from tariffwise.functions.numbers import safe_ratio
from tariffwise.operators.measures import weighted_mean
from tariffwise.plans.models import monthly_rates_weighted

YEAR_WEIGHT = 0.5
METHOD = "seasonal mean x level ratio"


def monthly_small_load(load: DataFrame, until: dt.date | None = None) -> DataFrame:
    """One value per district and month: mean of the month's small-class competitive load rows, in kWh."""
    small = load.filter(
        (F.col("customer_class") == "SMALL") & F.col("date").isNotNull() & F.col("cep_load_mwh").isNotNull()
    )
    if until is not None:
        small = small.filter(F.col("date") <= F.lit(until))
    return small.groupBy("utility", month_start("date").alias("month")).agg(
        (F.avg("cep_load_mwh") * 1000.0).alias("kwh")
    )


def load_forecast(
    load: DataFrame,
    horizon_months: int = 12,
    until_month: dt.date | None = None,
    history_until: dt.date | None = None,
) -> DataFrame:
    """Forecast small-class competitive load per district for the months after its last observed month.

    Forecasts run for horizon_months, or up to until_month when it is given.
    """
    history = monthly_small_load(load, history_until)
    last = history.groupBy("utility").agg(F.max("month").alias("last_month"))
    h = history.join(last, "utility").withColumn(
        "age", F.months_between("last_month", "month").cast("int")
    )
    profile = (
        h.withColumn("_weight", F.pow(F.lit(YEAR_WEIGHT), F.floor(F.col("age") / 12)))
        .groupBy("utility", F.month("month").alias("calendar_month"))
        .agg(weighted_mean("kwh", "_weight").alias("seasonal_kwh"), F.count(F.lit(1)).alias("history_months"))
    )
    level = h.groupBy("utility").agg(
        safe_ratio(
            F.avg(F.when(F.col("age") < 12, F.col("kwh"))),
            F.avg(F.when((F.col("age") >= 12) & (F.col("age") < 24), F.col("kwh"))),
        ).alias("level_ratio")
    )
    end = (
        F.lit(until_month).cast("date")
        if until_month is not None
        else F.add_months(F.col("last_month"), horizon_months)
    )
    future = last.withColumn(
        "month",
        F.explode(
            F.when(
                F.add_months("last_month", 1) <= end,
                F.sequence(F.add_months("last_month", 1), end, F.expr("INTERVAL 1 MONTH")),
            )
        ),
    )
    return (
        future.join(level, "utility", "left")
        .withColumn("calendar_month", F.month("month"))
        .join(profile, ["utility", "calendar_month"], "left")
        .select(
            "utility",
            "month",
            (F.col("seasonal_kwh") * F.coalesce(F.col("level_ratio"), F.lit(1.0))).alias("forecast_small_kwh"),
            F.coalesce(F.col("history_months"), F.lit(0)).cast("bigint").alias("history_months"),
            F.lit(METHOD).alias("method"),
        )
    )


def last_load_year(load: DataFrame) -> int | None:
    """Latest calendar year with dated load (one scalar)."""
    row = load.filter(F.col("date").isNotNull()).agg(F.max(F.year("date")).alias("y")).first()
    return None if row is None else row["y"]


def benchmark_forecast(
    changes: DataFrame, load: DataFrame, target_year: int, grid: DistrictGrid = DistrictGrid()
) -> DataFrame:
    """Predicted load-weighted default rate per grid operator for target_year.

    Rates come from the schedule as it stands through the end of the target year (scheduled
    changes included, the last rate carried forward); weights from load_forecast built on the
    history before the target year.
    """
    weights = load_forecast(
        load,
        until_month=dt.date(target_year, 12, 1),
        history_until=dt.date(target_year - 1, 12, 31),
    )
    rates = monthly_rates_weighted(changes, dt.date(target_year, 12, 31), grid).filter(
        F.col("month") >= F.lit(dt.date(target_year, 1, 1))
    )
    joined = rates.join(weights, ["utility", "month"], "inner").withColumn(
        "_weight", F.col("forecast_small_kwh") * F.col("_copies")
    )
    return joined.groupBy(F.lit(target_year).cast("bigint").alias("year"), "grid_operator").agg(
        weighted_mean("std_offer_rate", "_weight").alias("predicted_weighted_standard_offer"),
        F.sum("_copies").alias("rate_months"),
    )
