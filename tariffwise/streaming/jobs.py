"""Streaming versions of the scraper, the sales staging and two running aggregates.

Every job reads a file stream, keeps its progress in a checkpoint folder and writes in a
way that a restart from that checkpoint neither loses nor doubles rows:

* ``scraped_rates_stream``: per-row transformation appended by the file sink, whose commit
  log makes each output file count once.
* ``staged_sales_stream``: every micro-batch is landed and the workbooks it touches are
  re-staged from all their landed rows (a workbook's header may arrive after its data rows).
* ``market_totals_stream`` and ``load_benchmark_stream``: grouped aggregates whose state holds
  one row per group (bounded by years x states x tiers, or years x grid operators). The
  complete result replaces the result table at every trigger, so late rows for any year are
  counted and a replayed trigger writes the same table again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tariffwise.config import DEFAULT_AS_OF
from tariffwise.functions.dates import calendar_year, month_start
from tariffwise.functions.numbers import safe_ratio
from tariffwise.operators.measures import clean_sum
from tariffwise.plans import pages, staging
from tariffwise.plans.models import monthly_rates_weighted
from tariffwise.plans.revisions import BatchedTable
from tariffwise.sinks.tables import replace_table

PAGE_SCHEMA = "page_id bigint, url string, html string, fetched_at timestamp"
SHEET_ROW_SCHEMA = "path string, sheet string, sheet_no int, row_no bigint, cells array<string>"
STAGED_SALES_SCHEMA = (
    "year bigint, utility_number bigint, utility_name string, part string, service_type string, "
    "data_type string, state string, ownership string, ba_code string, revenue double, sales_kwh double, "
    "customers double, customer_type string, source_file string"
)
SALES_STREAM_SCHEMA = (
    "year bigint, utility_number bigint, utility_name string, part string, service_type string, "
    "data_type string, state string, ownership string, ba_code string, revenue double, sales_kwh double, "
    "customers double, customer_type string, source_file string, loaded_at timestamp"
)
LOAD_STREAM_SCHEMA = (
    "date date, utility string, customer_class string, cep_load_mwh double, total_class_load_mwh double"
)


def exact_glob(path: str) -> str:
    """A glob that matches exactly this path, so a stream accepts a single file as well as a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_parquet_stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing under path (a folder, or a single file)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(exact_glob(path))


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available now, then stop (a bounded run of a restartable stream)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def scraped_rates_stream(pages_stream: DataFrame, output_dir: str, checkpoint: str) -> StreamingQuery:
    """Scrape default rates from pages as they arrive and append them to a Parquet table."""
    rates = pages.scraped_rates(pages.rate_tables_from_pages(pages_stream))
    return (
        rates.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )


def staged_sales_table(spark: SparkSession, root: str) -> BatchedTable:
    """Staged sales kept per workbook: landed sheet rows are re-staged per touched workbook."""
    return BatchedTable(
        spark,
        root,
        staging.stage_sales,
        STAGED_SALES_SCHEMA,
        staging.STAGED_SALES_COLUMNS,
        group="path",
        result_group="source_file",
    )


def staged_sales_stream(rows_stream: DataFrame, table: BatchedTable, checkpoint: str) -> StreamingQuery:
    """Stage sales sheet rows while workbooks land; rows of one workbook may span many triggers."""
    return (
        rows_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: table.merge(batch, int(batch_id)))
        .start()
    )


def market_totals(sales: DataFrame) -> DataFrame:
    """Rows and sums (null and NaN ignored) per year, state and customer tier."""
    return sales.groupBy("year", "state", "customer_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        clean_sum("revenue").alias("revenue"),
        clean_sum("sales_kwh").alias("sales_kwh"),
        clean_sum("customers").alias("customers"),
    )


def _replace_each_trigger(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, output_dir)

    return write


def market_totals_stream(sales_stream: DataFrame, output_dir: str, checkpoint: str) -> StreamingQuery:
    """Market totals kept current from the sales stream; late rows of any year update their group."""
    return (
        market_totals(sales_stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_each_trigger(output_dir))
        .start()
    )


def benchmark_parts(load: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per (year, grid operator): weighted rate numerator and weight over every (rate, load) pair.

    Summing pair by pair gives the same numerator and weight as summing small-class load per
    (month, district, rate) first, so the stream needs state for one row per year and grid operator.
    ``monthly`` may be in weighted form (a ``_copies`` count per rate row).
    """
    pairs = load.filter(F.col("date").isNotNull()).withColumn("month", month_start("date")).join(
        monthly, ["utility", "month"], "inner"
    )
    small = (F.col("customer_class") == "SMALL") & F.col("cep_load_mwh").isNotNull()
    copies = F.col("_copies") if "_copies" in monthly.columns else F.lit(1)
    kwh = F.col("cep_load_mwh") * 1000.0 * copies
    return pairs.groupBy(calendar_year("month").alias("year"), F.col("grid_operator")).agg(
        F.sum(F.when(small & F.col("std_offer_rate").isNotNull(), kwh * F.col("std_offer_rate"))).alias("_weighted"),
        F.sum(F.when(small, kwh)).alias("_weight"),
    )


def load_benchmark_stream(
    load_stream: DataFrame, changes: DataFrame, output_dir: str, checkpoint: str, as_of: dt.date = DEFAULT_AS_OF
) -> StreamingQuery:
    """Yearly load-weighted default rate kept current while monthly load rows stream in."""
    parts = benchmark_parts(load_stream, monthly_rates_weighted(changes, as_of))

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(
            batch.select(
                "year", "grid_operator", safe_ratio("_weighted", "_weight").alias("weighted_standard_offer")
            ),
            output_dir,
        )

    return (
        parts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .start()
    )
