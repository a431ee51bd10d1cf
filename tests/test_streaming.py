"""Streams over files landing in several steps, stopped and restarted from their checkpoints,
end equal to the batch jobs over all rows."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tariffwise.plans import models, pages, staging
from tariffwise.streaming import jobs as streams
from tests.helpers import assert_same_rows


def _land_in_parts(src: str, dst: str, parts: int, order_by: str | None = None):
    """Split a table into several files; returns a function landing the first k of them."""
    table = pq.read_table(src)
    if order_by:
        table = table.sort_by(order_by)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(dst, exist_ok=True)

    def land(upto: int) -> None:
        for i in range(upto):
            path = os.path.join(dst, f"part-{i:03d}.parquet")
            if not os.path.exists(path):
                pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)

    return land


@pytest.fixture()
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_scraped_rates_stream_restart(spark, tables):
    root = tempfile.mkdtemp()
    land = _land_in_parts(os.path.join(tables, "rate_pages.parquet"), f"{root}/in", 4, "fetched_at")
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    land(2)
    streams.run_to_end(streams.scraped_rates_stream(streams.read_parquet_stream(spark, f"{root}/in", streams.PAGE_SCHEMA, 1), out, ckpt))
    land(4)
    streams.run_to_end(streams.scraped_rates_stream(streams.read_parquet_stream(spark, f"{root}/in", streams.PAGE_SCHEMA, 1), out, ckpt))
    expected = pages.scraped_rates(pages.rate_tables_from_pages(spark.read.parquet(os.path.join(tables, "rate_pages.parquet"))))
    assert_same_rows(spark.read.parquet(out).toPandas(), expected.toPandas())


def test_staged_sales_stream_with_workbooks_split_across_triggers(spark, tables):
    root = tempfile.mkdtemp()
    # Rows land out of order, so data rows of a workbook can arrive before its header row.
    land = _land_in_parts(os.path.join(tables, "sales_sheet_rows.parquet"), f"{root}/in", 5, "row_no")
    table = streams.staged_sales_table(spark, f"{root}/store")
    ckpt = f"{root}/ckpt"
    land(3)
    streams.run_to_end(streams.staged_sales_stream(streams.read_parquet_stream(spark, f"{root}/in", streams.SHEET_ROW_SCHEMA, 2), table, ckpt))
    land(5)
    streams.run_to_end(streams.staged_sales_stream(streams.read_parquet_stream(spark, f"{root}/in", streams.SHEET_ROW_SCHEMA, 2), table, ckpt))
    expected = staging.stage_sales(spark.read.parquet(os.path.join(tables, "sales_sheet_rows.parquet")))
    assert_same_rows(table.current().toPandas(), expected.toPandas())


def test_market_totals_stream_counts_late_rows(spark, tables):
    root = tempfile.mkdtemp()
    # Landing order is by loaded_at, so revisions for old years arrive late.
    land = _land_in_parts(os.path.join(tables, "retail_sales.parquet"), f"{root}/in", 4, "loaded_at")
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    land(1)
    streams.run_to_end(streams.market_totals_stream(streams.read_parquet_stream(spark, f"{root}/in", streams.SALES_STREAM_SCHEMA, 1), out, ckpt))
    land(4)
    streams.run_to_end(streams.market_totals_stream(streams.read_parquet_stream(spark, f"{root}/in", streams.SALES_STREAM_SCHEMA, 1), out, ckpt))
    expected = streams.market_totals(spark.read.parquet(os.path.join(tables, "retail_sales.parquet")))
    assert_same_rows(spark.read.parquet(out).toPandas(), expected.toPandas())


def test_load_benchmark_stream_equals_batch_benchmark(spark, tables):
    root = tempfile.mkdtemp()
    land = _land_in_parts(os.path.join(tables, "district_load.parquet"), f"{root}/in", 3)
    changes = spark.read.parquet(os.path.join(tables, "rate_changes.parquet"))
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    land(2)
    streams.run_to_end(streams.load_benchmark_stream(streams.read_parquet_stream(spark, f"{root}/in", streams.LOAD_STREAM_SCHEMA, 1), changes, out, ckpt))
    land(3)
    streams.run_to_end(streams.load_benchmark_stream(streams.read_parquet_stream(spark, f"{root}/in", streams.LOAD_STREAM_SCHEMA, 1), changes, out, ckpt))
    load = spark.read.parquet(os.path.join(tables, "district_load.parquet"))
    expected = models.annual_benchmark(models.monthly_load_rates(models.monthly_rates(changes), load))
    assert_same_rows(spark.read.parquet(out).toPandas(), expected.toPandas())
