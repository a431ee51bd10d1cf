"""Malformed pages and empty tables. All pages and rows are made up for the tests."""

import datetime as dt
import time

from tariffwise.functions.text import normalize_name
from tariffwise.plans.builds import COMPARISON_SCHEMA, snapshot_comparison
from tariffwise.plans.pages import page_anchor_inventory, rate_tables_from_pages
from tariffwise.sinks.tables import replace_table
from tariffwise.sources.html import absolute_url, parse_page, table_rows

PAGE = """<![x bad section]><a href="http://[oops">broken</a><a href="/a">good</a>
<table><tr><td><p>Residential Standard Offer Rates</p></td></tr>
<tr><th>District</th><th>As of 
June 1, 2018 Rate</th></tr><tr><td>VERSANT POWER</td><td>$0.08</td></tr></table>"""


def test_malformed_link_keeps_its_row_without_address(spark):
    pages = spark.createDataFrame([(1, "http://x.example/b", PAGE)], "page_id long, url string, html string")
    urls = [r["url"] for r in page_anchor_inventory(pages).orderBy("position").collect()]
    assert urls == [None, "http://x.example/a"]
    assert rate_tables_from_pages(pages).count() >= 0
    assert absolute_url(None, None) is None


def test_unclosed_paragraphs_parse_in_linear_time():
    began = time.process_time()
    parse_page("<p>text" * 16_000)
    assert time.process_time() - began < 2


def test_first_paragraph_of_a_table_is_read():
    assert [first_p for _, first_p, _, _ in table_rows(PAGE, "standard OFFER", "versant")] == ["Residential Standard Offer Rates"]


def test_open_rows_and_cells_parse_in_linear_time():
    page = "<table><p>Rates</p><th>District<th>Rate" + "<tr><td>Some Power<td>1" * 20_000
    began = time.process_time()
    parsed = parse_page(page)
    assert len(parsed.rows) == 20_000 and len(parsed.cells) == 40_000
    assert not list(table_rows(page, "rates", "other"))
    assert time.process_time() - began < 4
    # Each open cell holds all text after it, so rows come in parts of bounded size.
    parts = table_rows(page, "rates", "some power")
    assert len(next(parts)[3]) < 100
    began = time.process_time()
    assert len(parse_page("<table><tr><td><p>x" * 20_000).tables) == 20_000
    assert time.process_time() - began < 4


def test_long_tables_come_in_parts():
    page = "<table><p>Rates</p>" + "<tr><th>x</th><td>Some Power</td><td>1</td></tr>" * 1_200
    assert [len(rows) for *_, rows in table_rows(page, "rates", "some")] == [500, 500, 200]


def test_empty_tables_read_back_empty(spark, tmp_path):
    rows = spark.createDataFrame([], "year long, name string")
    stored = replace_table(rows, str(tmp_path / "t"), ["year"])
    assert stored.columns == ["year", "name"] and stored.count() == 0


def test_empty_snapshot_replaces_its_date(spark, tmp_path):
    date, folder = dt.date(2024, 1, 1), str(tmp_path / "s")
    empty = spark.createDataFrame([], COMPARISON_SCHEMA)
    one = spark.createDataFrame([tuple(None for _ in empty.columns)], COMPARISON_SCHEMA)
    assert snapshot_comparison(one, folder, date).count() == 1
    assert snapshot_comparison(one, folder, dt.date(2024, 2, 1)).count() == 1
    assert snapshot_comparison(empty, folder, date).count() == 0
    assert snapshot_comparison(one, folder, dt.date(2024, 2, 1)).count() == 1


def test_names_match_across_unicode_spaces(spark):
    names = spark.createDataFrame([("A Power, Inc.",), ("a　power inc",), ("A  Power Inc",)], "name string")
    assert {r[0] for r in names.select(normalize_name("name")).collect()} == {"A POWER INC"}
