"""Forecasts checked against held-out history."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tariffwise.plans import forecast, models


def test_benchmark_forecast_is_close_on_held_out_years(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    load = spark.read.parquet(f"{tables}/district_load.parquet")
    changes = spark.read.parquet(f"{tables}/rate_changes.parquet")
    actual = models.annual_benchmark(models.monthly_load_rates(models.monthly_rates(changes), load))
    for year in (2022, 2023, 2024):
        predicted = forecast.benchmark_forecast(changes, load, year)
        pairs = predicted.join(actual, ["year", "grid_operator"]).collect()
        assert pairs, year
        for r in pairs:
            assert abs(r.predicted_weighted_standard_offer / r.weighted_standard_offer - 1) < 0.05, (year, r)


def test_benchmark_forecast_without_the_years_own_changes(spark, data_root):
    """Rates and load both end with the year before; the last rate carried forward misses by about a tenth."""
    tables = os.path.join(data_root, "sf0.1")
    load = spark.read.parquet(f"{tables}/district_load.parquet")
    changes = spark.read.parquet(f"{tables}/rate_changes.parquet")
    actual = models.annual_benchmark(models.monthly_load_rates(models.monthly_rates(changes), load))
    for year in (2022, 2023, 2024):
        known = changes.filter(F.col("start_date") < F.lit(dt.date(year, 1, 1)))
        pairs = forecast.benchmark_forecast(known, load, year).join(actual, ["year", "grid_operator"]).collect()
        assert pairs, year
        for r in pairs:
            assert abs(r.predicted_weighted_standard_offer / r.weighted_standard_offer - 1) < 0.12, (year, r)


def test_load_forecast_beats_last_year_on_held_out_months(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    load = spark.read.parquet(f"{tables}/district_load.parquet")
    history = forecast.monthly_small_load(load)
    year = 2024
    predicted = forecast.load_forecast(load, until_month=dt.date(year, 12, 1), history_until=dt.date(year - 1, 12, 31))
    last_year = history.select("utility", F.add_months("month", 12).alias("month"), F.col("kwh").alias("naive"))
    scored = (
        predicted.join(history, ["utility", "month"])
        .join(last_year, ["utility", "month"])
        .filter(F.year("month") == year)
        .agg(
            F.avg(F.abs(F.col("forecast_small_kwh") / F.col("kwh") - 1)).alias("model"),
            F.avg(F.abs(F.col("naive") / F.col("kwh") - 1)).alias("naive"),
            F.count(F.lit(1)).alias("n"),
        )
        .first()
    )
    assert scored.n > 100
    assert scored.model <= scored.naive


def test_every_district_gets_a_full_horizon(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    load = spark.read.parquet(f"{tables}/district_load.parquet")
    per = forecast.load_forecast(load, horizon_months=6).groupBy("utility").count().collect()
    districts = load.select("utility").distinct().count()
    assert len(per) == districts and {r["count"] for r in per} == {6}
