"""Runnable jobs: each takes a session and the folder holding the staged tables
(``<name>.parquet`` per table) and returns the job's result as a DataFrame.

Jobs that store tables write them under the session's warehouse folder
(see ``tariffwise.session.warehouse_dir``) and return what they stored.

    python -m tariffwise <job> <tables_dir>   prints a job's result
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tariffwise.config import DEFAULT_AS_OF
from tariffwise.plans import (
    analytics,
    builds,
    diagnostics,
    entities,
    forecast,
    landing,
    launches,
    models,
    pages,
    reports,
    revisions,
    schedules,
    staging,
)
from tariffwise.session import run_dir, warehouse_dir
from tariffwise.sinks.tables import export_csv, replace_table
from tariffwise.sources.tables import scan_table, table_path
from tariffwise.streaming import jobs as streams

SALES_INPUT = (
    "year",
    "utility_name",
    "state",
    "customer_type",
    "service_type",
    "ownership",
    "ba_code",
    "revenue",
    "sales_kwh",
    "customers",
)


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "retail_sales")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "rate_changes", ["start_date", "utility", "std_offer_rate"])


def _load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "district_load")


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "district_customers")


def _monthly(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    return models.monthly_rates(_changes(spark, tables_dir), as_of)


def _load_rates(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    weighted = models.monthly_rates_weighted(_changes(spark, tables_dir), as_of)
    return models.monthly_load_rates(weighted, _load(spark, tables_dir))


def _benchmark(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    return models.annual_benchmark(_load_rates(spark, tables_dir, as_of))


def _suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.supplier_sales(_sales(spark, tables_dir).select(*SALES_INPUT))


def _comparison(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return models.rate_comparison(_suppliers(spark, tables_dir), _benchmark(spark, tables_dir, as_of))


# Models


def supplier_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _suppliers(spark, tables_dir)


def rate_validity_intervals(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return models.rate_validity_intervals(_changes(spark, tables_dir), as_of)


def monthly_rates(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _monthly(spark, tables_dir, as_of)


def monthly_load_rates(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _load_rates(spark, tables_dir, as_of)


def annual_benchmark(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _benchmark(spark, tables_dir, as_of)


def rate_comparison(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _comparison(spark, tables_dir, as_of)


# Reports


def headline_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.headline_total(_comparison(spark, tables_dir))


def annual_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.annual_premium(_comparison(spark, tables_dir))


def annual_customer_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.annual_customer_impact(_comparison(spark, tables_dir))


def supplier_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.supplier_ranking(_comparison(spark, tables_dir))


def price_trends(spark: SparkSession, tables_dir: str, supplier: str | None = None) -> DataFrame:
    return reports.price_trends(_comparison(spark, tables_dir), supplier)


def supplier_rate_trend(spark: SparkSession, tables_dir: str, supplier: str | None = None) -> DataFrame:
    return reports.supplier_rate_trend(_comparison(spark, tables_dir), supplier)


def series_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.series_endpoints(reports.price_trends(_comparison(spark, tables_dir), None))


def sales_measure_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_measure_totals(_comparison(spark, tables_dir))


def supplier_kwh_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.supplier_kwh_share(_comparison(spark, tables_dir))


# Analytics


def market_overview_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.market_overview_by_state(_sales(spark, tables_dir))


def approx_distinct_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_suppliers(_sales(spark, tables_dir))


def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_rate_quantiles(_sales(spark, tables_dir))


def supplier_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.supplier_rate_history(_comparison(spark, tables_dir))


def cumulative_excess_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cumulative_excess_cost(_comparison(spark, tables_dir))


def excess_cost_by_grid_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.excess_cost_by_grid_operator(_comparison(spark, tables_dir))


def top_suppliers_by_year(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return analytics.top_suppliers_by_year(_sales(spark, tables_dir).select(*SALES_INPUT), k)


def supplier_classification_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.supplier_classification_by_year(_comparison(spark, tables_dir))


def excess_cost_per_customer_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.excess_cost_per_customer_by_supplier(_comparison(spark, tables_dir))


def benchmark_by_district_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.benchmark_by_district_year(_load_rates(spark, tables_dir, DEFAULT_AS_OF))


def customer_migration_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_migration_share(_customers(spark, tables_dir))


def load_migration_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.load_migration_share(_load(spark, tables_dir))


def load_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.load_per_customer(_load(spark, tables_dir), _customers(spark, tables_dir))


def load_rate_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.load_rate_asof(_load(spark, tables_dir), _changes(spark, tables_dir))


# Diagnostics


def sales_without_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.sales_without_benchmark(_suppliers(spark, tables_dir), _benchmark(spark, tables_dir, DEFAULT_AS_OF))


def comparison_funnel(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return diagnostics.comparison_funnel(_sales(spark, tables_dir), _benchmark(spark, tables_dir, as_of))


def survey_against_state_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sales record counts by its latest load, and each month of load by its latest release."""
    suppliers = models.supplier_sales(revisions.latest_load_per_key(_sales(spark, tables_dir)))
    return diagnostics.survey_against_state_load(suppliers, latest_load_by_release(spark, tables_dir))


def unmatched_load_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = models.monthly_rates_weighted(_changes(spark, tables_dir), DEFAULT_AS_OF)
    return diagnostics.unmatched_load_months(_load(spark, tables_dir), monthly)


def rate_change_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.rate_change_overlaps(models.monthly_rates_weighted(_changes(spark, tables_dir), DEFAULT_AS_OF))


def duplicate_sales_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.duplicate_sales_keys(_sales(spark, tables_dir))


def sales_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.sales_null_profile(_sales(spark, tables_dir))


def _quarantine(spark: SparkSession, name: str, flagged: DataFrame) -> DataFrame:
    return replace_table(flagged, f"{warehouse_dir(spark)}/quarantine/{name}")


def validate_rate_schedule(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Flags rate schedule rows, stores them in the quarantine table and returns the stored rows."""
    return _quarantine(spark, "rate_schedule", diagnostics.validate_rate_schedule(_changes(spark, tables_dir), as_of))


def load_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags monthly load rows, stores them in the quarantine table and returns the stored rows."""
    return _quarantine(spark, "district_load", diagnostics.load_consistency_check(_load(spark, tables_dir)))


# Staging from raw sheet rows


def _sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "sales_sheet_rows")


def _migration_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "migration_sheet_rows")


def stage_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_sales(_sales_rows(spark, tables_dir))


def stage_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_load(_migration_rows(spark, tables_dir))


def stage_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_customers(_migration_rows(spark, tables_dir))


def sales_cell_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists bad measure cells, stores them in the quarantine table and returns the stored rows."""
    return _quarantine(spark, "sales_cells", staging.sales_cell_rejects(_sales_rows(spark, tables_dir)))


def sales_layout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.sales_layout_report(_sales_rows(spark, tables_dir))


def latest_load_by_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.latest_load_by_release(_migration_rows(spark, tables_dir))


def load_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.load_restatements(_migration_rows(spark, tables_dir))


# Stored builds


def build_models(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Writes the model tables, publishes the comparison view, returns rows stored per model."""
    result = builds.build_models(
        _sales(spark, tables_dir), _changes(spark, tables_dir), _load(spark, tables_dir),
        f"{warehouse_dir(spark)}/models", as_of,
    )
    return builds.build_models_report(result)


def republish_corrected_comparison(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Publishes the comparison by name, corrects the sales beneath it and returns how each year moved."""
    return builds.republish_corrected_comparison(
        _sales(spark, tables_dir), _changes(spark, tables_dir), _load(spark, tables_dir),
        f"{warehouse_dir(spark)}/republished", as_of,
    )


def stage_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages sales, customers and load from downloaded files; returns what each workbook gave, damaged ones included."""
    return landing.stage_landed_files(scan_table(spark, tables_dir, "landed_files"), f"{warehouse_dir(spark)}/landing")


def refresh_staged_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites the four staged tables from landed sheet rows and the rate schedule; returns rows written."""
    staged = builds.refresh_staged_tables(
        _sales_rows(spark, tables_dir), _migration_rows(spark, tables_dir), _changes(spark, tables_dir),
        f"{warehouse_dir(spark)}/stage",
    )
    return builds.staged_tables_report(staged)


def refresh_and_compare(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Raw sheet rows to comparison rows, storing the staged and model tables on the way."""
    return builds.refresh_and_compare(
        _sales_rows(spark, tables_dir), _migration_rows(spark, tables_dir), _changes(spark, tables_dir),
        f"{warehouse_dir(spark)}/end_to_end", as_of,
    )


def snapshot_comparison(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stores the comparison as the snapshot dated as_of and returns that snapshot's stored rows."""
    return builds.snapshot_comparison(
        _comparison(spark, tables_dir, as_of), f"{warehouse_dir(spark)}/snapshots/rate_comparison", as_of
    )


def export_comparison_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the comparison as JSON records and returns them read back with the declared schema."""
    return builds.export_comparison_json(
        _comparison(spark, tables_dir), f"{warehouse_dir(spark)}/exports/rate_comparison_json"
    )


# Web pages


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "rate_pages")


def page_anchor_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_anchor_inventory(_pages(spark, tables_dir))


def sales_archive_links(spark: SparkSession, tables_dir: str, start_year: int = 2012, end_year: int = 2024) -> DataFrame:
    return pages.sales_archive_links(_pages(spark, tables_dir), start_year, end_year)


def migration_file_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.migration_file_link(_pages(spark, tables_dir))


def rate_tables_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.rate_tables_from_pages(_pages(spark, tables_dir))


def scraped_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.scraped_rates(pages.rate_tables_from_pages(_pages(spark, tables_dir)))


def latest_page_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.latest_page_per_url(_pages(spark, tables_dir))


# Launch log

LAUNCH_SCHEMA = "log_id bigint, date date, state string, state_id string, family string"


def normalize_launch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalizes the launch log, writes it as CSV with a header row and returns the CSV read back."""
    result = launches.normalize_launch_log(
        scan_table(spark, tables_dir, "launch_log"), scan_table(spark, tables_dir, "vehicle_families")
    )
    path = f"{warehouse_dir(spark)}/exports/launch_log_csv"
    export_csv(result, path)
    return spark.read.schema(LAUNCH_SCHEMA).option("header", "true").option("escape", '"').csv(path)


def launch_log_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads launch logs saved as tab-separated text, writes their events as CSV and reports every line."""
    lines = launches.launch_log_lines(scan_table(spark, tables_dir, "text_files"), scan_table(spark, tables_dir, "vehicle_families"))
    path = run_dir(spark, "launch_log_lines")
    lines.write.parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)
    export_csv(lines.filter("problem IS NULL").drop("problem"), f"{warehouse_dir(spark)}/exports/launch_events_csv")
    return lines


def rate_schedule_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed between saved versions of the rate schedule, since a past rate that is edited moves every figure."""
    return schedules.schedule_edits(scan_table(spark, tables_dir, "text_files"))


# Revisions and incremental refresh

SALES_SCHEMA = (
    "year bigint, utility_number bigint, utility_name string, part string, service_type string, "
    "data_type string, state string, ownership string, ba_code string, revenue double, sales_kwh double, "
    "customers double, customer_type string, source_file string, loaded_at timestamp"
)


def revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.revision_impact(_sales(spark, tables_dir))


def upsert_sales_revisions(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merges staged sales into a current table by key, one landing year at a time.

    Pass the store_dir of an earlier, stopped run to resume it; by default a new store is used.
    """
    table = revisions.KeyedTable(
        spark,
        store_dir or run_dir(spark, "upsert_sales_revisions"),
        revisions.latest_load_per_key,
        SALES_SCHEMA,
        diagnostics.SALES_COLUMNS,
    )
    return revisions.run_in_batches(table, _sales(spark, tables_dir), revisions.landing_year())


def incremental_comparison_refresh(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Keeps a stored comparison current while sales land one landing year at a time.

    Rate changes and load are fixed, so the benchmark is computed once and stored with the run. Each
    landed row is compared on its own, so a batch adds its rows and touches no others.
    """
    root = store_dir or run_dir(spark, "incremental_comparison_refresh")
    benchmark = replace_table(_benchmark(spark, tables_dir, as_of), f"{root}/benchmark")

    def rebuild(rows: DataFrame) -> DataFrame:
        return models.rate_comparison(models.supplier_sales(rows), benchmark)

    table = revisions.AppendedTable(
        spark,
        root,
        rebuild,
        builds.COMPARISON_SCHEMA,
        models.COMPARISON_COLUMNS,
    )
    return revisions.run_in_batches(table, _sales(spark, tables_dir), revisions.landing_year())


def supplier_entity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.supplier_entity_clusters(
        scan_table(spark, tables_dir, "retail_sales", ["utility_number", "utility_name"])
    )


def supplier_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.supplier_name_history(
        scan_table(spark, tables_dir, "retail_sales", ["utility_number", "utility_name", "year"])
    )


def headline_history(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return revisions.headline_history(_sales(spark, tables_dir), _benchmark(spark, tables_dir, as_of))


def choice_premium_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.choice_premium_by_state(_sales(spark, tables_dir))


def migration_during_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.migration_during_rates(_changes(spark, tables_dir), _customers(spark, tables_dir))


def rate_schedule_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return diagnostics.rate_schedule_audit(scraped_rates(spark, tables_dir), _changes(spark, tables_dir), as_of)


# Streams: each call runs a new, restartable stream over the table to its end.


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_dir(spark, name)
    return f"{root}/output", f"{root}/checkpoint"


def stream_scraped_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    output, checkpoint = _stream_dirs(spark, "stream_scraped_rates")
    source = streams.read_parquet_stream(spark, table_path(tables_dir, "rate_pages"), streams.PAGE_SCHEMA)
    streams.run_to_end(streams.scraped_rates_stream(source, output, checkpoint))
    return spark.read.parquet(output).select("start_date", "utility", "std_offer_rate")


def stream_stage_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, checkpoint = _stream_dirs(spark, "stream_stage_sales")
    table = streams.staged_sales_table(spark, root)
    source = streams.read_parquet_stream(spark, table_path(tables_dir, "sales_sheet_rows"), streams.SHEET_ROW_SCHEMA)
    streams.run_to_end(streams.staged_sales_stream(source, table, checkpoint))
    return table.current()


def stream_market_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    output, checkpoint = _stream_dirs(spark, "stream_market_totals")
    source = streams.read_parquet_stream(spark, table_path(tables_dir, "retail_sales"), streams.SALES_STREAM_SCHEMA)
    streams.run_to_end(streams.market_totals_stream(source, output, checkpoint))
    return spark.read.parquet(output)


def stream_load_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    output, checkpoint = _stream_dirs(spark, "stream_load_benchmark")
    source = streams.read_parquet_stream(spark, table_path(tables_dir, "district_load"), streams.LOAD_STREAM_SCHEMA)
    streams.run_to_end(streams.load_benchmark_stream(source, _changes(spark, tables_dir), output, checkpoint))
    return spark.read.parquet(output)


# Forecasts


def load_forecast(spark: SparkSession, tables_dir: str, horizon_months: int = 12) -> DataFrame:
    """Small-class competitive load per district for the months after each district's history."""
    return forecast.load_forecast(_load(spark, tables_dir), horizon_months)


def benchmark_forecast(spark: SparkSession, tables_dir: str, target_year: int | None = None) -> DataFrame:
    """Next year's load-weighted default rate per grid operator (by default the year after the last load)."""
    load = _load(spark, tables_dir)
    if target_year is None:
        last = forecast.last_load_year(load)
        target_year = (last or dt.date.today().year - 1) + 1
    return forecast.benchmark_forecast(_changes(spark, tables_dir), load, target_year)


def excess_cost_by_supplier_and_grid_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.excess_cost_by_supplier_and_grid_operator(_comparison(spark, tables_dir))


def supplier_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.supplier_price_spread(_comparison(spark, tables_dir))


def benchmark_weight_sensitivity(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The yearly benchmark beside the same rule weighted by all small-class load."""
    weighted = models.monthly_rates_weighted(_changes(spark, tables_dir), as_of)
    return analytics.benchmark_weight_sensitivity(weighted, _load(spark, tables_dir))


def supplier_entries_and_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Competitive suppliers that started or stopped selling to households, per year."""
    return analytics.supplier_entries_and_exits(_suppliers(spark, tables_dir))
