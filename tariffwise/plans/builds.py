"""Stored builds: the staged tables, the model tables with the comparison view, dated snapshots
and the JSON export for the web report.

Each model is written, then read back by the next one, in dependency order:

    maine_eia (supplier sales) --------------------------------------+
    monthly_standard_offer -> monthly_load_and_rate_class ->         |
                              weighted_standard_offer ---------------+-> v_rate_comparison (view)

Reading stored results back cuts the lineage at every model, so a lost executor recomputes
at most one model, and a failing model stops the run before anything downstream is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffwise.config import DEFAULT_AS_OF
from tariffwise.plans import models, staging
from tariffwise.plans.revisions import latest_load_per_key
from tariffwise.sinks.tables import (
    Publication,
    export_json,
    publish_view,
    read_json_records,
)

COMPARISON_SCHEMA = (
    "year bigint, utility_name string, grid_operator string, revenue double, customers double, "
    "sales_kwh double, kwh_rate double, weighted_standard_offer double, res_cost_variance double"
)
COMPARISON_VIEW = "v_rate_comparison"
#: The comparison over the published tables, so that it follows any of them that is replaced.
COMPARISON_QUERY = """
SELECT year, utility_name, grid_operator, revenue, customers, sales_kwh, kwh_rate, weighted_standard_offer,
       (kwh_rate - weighted_standard_offer) * sales_kwh AS res_cost_variance
FROM maine_eia JOIN weighted_standard_offer USING (grid_operator, year)
"""


@dataclass(frozen=True)
class BuildResult:
    """Stored tables of a build and the published comparison."""

    counts: list[tuple[str, int]]
    comparison: DataFrame


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]], name_column: str) -> DataFrame:
    return spark.createDataFrame(counts, f"{name_column} string, row_count bigint")


def build_models(
    sales: DataFrame,
    changes: DataFrame,
    load: DataFrame,
    target_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    view_name: str = COMPARISON_VIEW,
    publication: Publication | None = None,
) -> BuildResult:
    """Write the four model tables under target_dir and publish them and the comparison view by name,
    in place of earlier ones, so that other sessions can read them.

    With a publication, the tables join those already written to it, and all are published together.
    """
    spark = sales.sparkSession
    publication = publication or Publication(spark, target_dir)
    suppliers = publication.write(models.supplier_sales(sales), "maine_eia")
    monthly = publication.write(models.monthly_rates(changes, as_of), "monthly_standard_offer")
    load_rates = publication.write(models.monthly_load_rates(monthly, load), "monthly_load_and_rate_class")
    benchmark = publication.write(models.annual_benchmark(load_rates), "weighted_standard_offer")
    publication.publish()
    comparison = publish_view(spark, view_name, COMPARISON_QUERY)
    counts = [
        ("maine_eia", suppliers.count()),
        ("monthly_standard_offer", monthly.count()),
        ("monthly_load_and_rate_class", load_rates.count()),
        ("weighted_standard_offer", benchmark.count()),
        (view_name, spark.table(view_name).count()),
    ]
    return BuildResult(counts, comparison)


def _yearly_figures(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """Rows and excess cost per year, as another session that knows only the view's name reads them."""
    years = spark.newSession().table(COMPARISON_VIEW).groupBy("year")
    figures = years.agg(F.count("*").alias(f"{prefix}_rows"), F.sum("res_cost_variance").alias(f"{prefix}_variance"))
    figures.write.mode("overwrite").parquet(path)
    return spark.read.schema(figures.schema).parquet(path)


def republish_corrected_comparison(
    sales: DataFrame, changes: DataFrame, load: DataFrame, target_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the models, then count revised sales by their latest load only, and compare the years.

    Only the table of supplier sales is replaced; the published view follows it.
    """
    spark = sales.sparkSession
    build_models(sales, changes, load, target_dir, as_of)
    published = _yearly_figures(spark, f"{target_dir}/published_years", "published")
    correction = Publication(spark, target_dir)
    correction.write(models.supplier_sales(latest_load_per_key(sales)), "maine_eia")
    correction.publish()
    corrected = _yearly_figures(spark, f"{target_dir}/corrected_years", "corrected")
    rows = lambda prefix: F.coalesce(f"{prefix}_rows", F.lit(0)).cast("bigint").alias(f"{prefix}_rows")
    return published.join(corrected, "year", "full").select(
        "year", rows("published"), "published_variance", rows("corrected"), "corrected_variance"
    )


def build_models_report(result: BuildResult) -> DataFrame:
    return _counts_frame(result.comparison.sparkSession, result.counts, "model")


@dataclass(frozen=True)
class StagedTables:
    sales: DataFrame
    customers: DataFrame
    load: DataFrame
    rate_schedule: DataFrame
    counts: list[tuple[str, int]]


def refresh_staged_tables(
    sales_rows: DataFrame,
    migration_rows: DataFrame,
    rate_schedule: DataFrame,
    target_dir: str,
    publication: Publication | None = None,
) -> StagedTables:
    """Full refresh of the four staged tables; sales are stored partitioned by year. Nothing is deduplicated.

    The tables are published by name once all four are written. With a publication, they are only
    written, and whoever made it publishes them.
    """
    target = publication or Publication(sales_rows.sparkSession, target_dir)
    sales = target.write(staging.stage_sales(sales_rows), "eia_df", ["year"])
    customers = target.write(staging.stage_customers(migration_rows), "customers_df")
    load = target.write(staging.stage_load(migration_rows), "load_df")
    schedule = target.write(rate_schedule.select("start_date", "utility", "std_offer_rate"), "standard_offer_df")
    if publication is None:
        target.publish()
    counts = [
        ("eia_df", sales.count()),
        ("customers_df", customers.count()),
        ("load_df", load.count()),
        ("standard_offer_df", schedule.count()),
    ]
    return StagedTables(sales, customers, load, schedule, counts)


def staged_tables_report(staged: StagedTables) -> DataFrame:
    return _counts_frame(staged.sales.sparkSession, staged.counts, "table_name")


def refresh_and_compare(
    sales_rows: DataFrame,
    migration_rows: DataFrame,
    rate_schedule: DataFrame,
    target_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Stage everything, then build every model from the staged tables; returns the comparison rows.

    Staged tables and models are published together, so a run that fails leaves the earlier ones.
    """
    publication = Publication(sales_rows.sparkSession, target_dir)
    staged = refresh_staged_tables(sales_rows, migration_rows, rate_schedule, target_dir, publication)
    built = build_models(staged.sales, staged.rate_schedule, staged.load, target_dir, as_of, publication=publication)
    return built.comparison


def snapshot_comparison(comparison: DataFrame, snapshots_dir: str, snapshot_date: dt.date) -> DataFrame:
    """Store the comparison as the snapshot of one date, replacing only that date's earlier snapshot."""
    # The date's own folder is written, so an empty comparison replaces an earlier snapshot as well.
    rows = comparison.select(*models.COMPARISON_COLUMNS)
    rows.write.mode("overwrite").parquet(f"{snapshots_dir}/snapshot_date={snapshot_date.isoformat()}")
    spark = comparison.sparkSession
    stored = spark.read.schema(f"{COMPARISON_SCHEMA}, snapshot_date date").parquet(snapshots_dir)
    return stored.filter(F.col("snapshot_date") == F.lit(snapshot_date).cast("date")).select(
        "snapshot_date", *models.COMPARISON_COLUMNS
    )


def export_comparison_json(comparison: DataFrame, export_dir: str) -> DataFrame:
    """Write the comparison as JSON records (nulls kept), replacing the earlier export, and read it back."""
    export_json(comparison.select(*models.COMPARISON_COLUMNS), export_dir)
    return read_json_records(comparison.sparkSession, export_dir, COMPARISON_SCHEMA)


__all__ = [
    "BuildResult",
    "StagedTables",
    "build_models",
    "build_models_report",
    "export_comparison_json",
    "refresh_and_compare",
    "refresh_staged_tables",
    "republish_corrected_comparison",
    "snapshot_comparison",
    "staged_tables_report",
]
