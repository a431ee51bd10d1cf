"""Staged tables straight from downloaded archives and workbooks, with a report on every workbook."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffwise.config import CUSTOMERS_SHEET, DEFAULT_AS_OF, LOAD_SHEET, MigrationSheetLayout
from tariffwise.operators.measures import clean_sum
from tariffwise.operators.reshape import union_frames
from tariffwise.plans import staging
from tariffwise.plans.builds import COMPARISON_VIEW, build_models
from tariffwise.plans.schedules import latest_schedule
from tariffwise.sinks.tables import Publication
from tariffwise.sources.files import scan_files
from tariffwise.sources.landed import MIGRATION, SALES, landed_sheet_rows


#: The main measure of a table is the first of these that it has.
MEASURES = (
    "res_cost_variance", "weighted_standard_offer", "small_load_daily_kwh", "std_offer_rate", "revenue", "cep_customers", "cep_load_mwh",
)


def _workbooks_and_rows(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All workbooks with whether they are readable, and the sheet rows of those that are."""
    source = F.when(F.col("workbook") == F.col("path"), F.col("path")).otherwise(F.concat_ws("/", "path", "workbook"))
    decoded = decoded.withColumn("source_file", source)
    books = decoded.filter("sheet IS NULL").groupBy("path", "workbook", "kind", "source_file").agg(
        F.max("error").isNull().alias("readable")
    )
    return books, decoded.filter("sheet IS NOT NULL").join(books.filter("readable").select("source_file"), "source_file", "left_semi")


def _rows_of(sound: DataFrame, kind: str) -> DataFrame:
    return sound.filter(F.col("kind") == kind).select(F.col("source_file").alias("path"), "sheet", "sheet_no", "row_no", "cells")


def _monthly(rows: DataFrame, layout: MigrationSheetLayout) -> DataFrame:
    """Monthly rows of one sheet of migration workbooks."""
    staged = staging.migration_rows(rows, layout)
    return staged.select("date", *layout.value_columns, "utility", "customer_class", F.col("path").alias("source_file"))


def stage_landed_files(files: DataFrame, target_dir: str) -> DataFrame:
    """Write eia_df, customers_df and load_df under target_dir and publish them by name, in place of earlier ones.

    Returns one row per workbook and table it feeds, with the rows staged from it and the sum of
    their main measure. Damaged files are reported as not readable and stage nothing, whatever
    could be read before the damage. Repeated keys stay. Each staged row names its source_file.
    """
    publication = Publication(files.sparkSession, target_dir)
    books, sound = _workbooks_and_rows(publication.keep(landed_sheet_rows(files), "sheet_rows"))
    sales, migration = _rows_of(sound, SALES), _rows_of(sound, MIGRATION)
    staged = [
        (SALES, "eia_df", "revenue", publication.write(staging.stage_sales(sales), "eia_df", ["year"])),
        (MIGRATION, "customers_df", "cep_customers", publication.write(_monthly(migration, CUSTOMERS_SHEET), "customers_df")),
        (MIGRATION, "load_df", "cep_load_mwh", publication.write(_monthly(migration, LOAD_SHEET), "load_df")),
    ]
    publication.publish()
    reports = []
    for kind, name, measure, table in staged:
        totals = table.groupBy("source_file").agg(F.count("*").alias("row_count"), clean_sum(measure).alias("control_total"))
        reports.append(
            books.filter(F.col("kind") == kind)
            .join(totals, "source_file", "left")
            .select(
                "path",
                "workbook",
                F.lit(name).alias("table_name"),
                "readable",
                F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                "control_total",
            )
        )
    return union_frames(reports)


def build_from_folder(spark: SparkSession, folder: str, target_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Staged tables, models and comparison from a folder of downloaded files, published by name together.

    Sales come from all readable archives, customers and load from the migration workbook of the
    latest release, and the rates from the last sound version of the schedule. Unreadable files are
    passed over. Until the run publishes its tables, everyone reads those of the run before.

    Returns one row per published name with its rows and the sum of its main measure.
    """
    files = scan_files(spark, folder, "*", recursive=True)
    is_text = F.col("path").rlike(r"\.(csv|tsv)$")
    publication = Publication(spark, target_dir)
    books, sound = _workbooks_and_rows(publication.keep(landed_sheet_rows(files.filter(~is_text)), "sheet_rows"))
    publication.write(staging.stage_sales(_rows_of(sound, SALES)), "eia_df", ["year"])
    migration = _rows_of(sound, MIGRATION)
    readable = books.filter(f"readable AND kind = '{MIGRATION}'").select(F.col("source_file").alias("path"))
    releases = readable.join(staging.release_of_workbooks(migration), "path", "left")
    latest = migration.join(releases.orderBy(F.desc_nulls_last("release"), F.desc("path")).limit(1).select("path"), "path", "left_semi")
    publication.write(_monthly(latest, CUSTOMERS_SHEET), "customers_df")
    publication.write(_monthly(latest, LOAD_SHEET), "load_df")
    texts = files.filter(is_text).withColumn("content", F.col("content").cast("string"))
    publication.write(latest_schedule(texts), "standard_offer_df")
    staged = publication.written
    build_models(staged["eia_df"], staged["standard_offer_df"], staged["load_df"], target_dir, as_of, publication=publication)
    return spark.createDataFrame(
        [_figures(spark, name) for name in [*staged, COMPARISON_VIEW]], "table_name string, row_count bigint, control_total double"
    )


def _figures(spark: SparkSession, name: str) -> tuple[str, int, float | None]:
    table = spark.table(name)
    measure = next(c for c in MEASURES if c in table.columns)
    return name, *table.agg(F.count("*"), clean_sum(measure)).first()
