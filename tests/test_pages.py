"""Link finders and the rate scraper on pages built here, including malformed and odd markup.

All pages and URLs below are made up for the test."""

import datetime as dt

import pytest

from tariffwise.plans import pages

BASE = "https://example.test/survey/annual/index.html"

INDEX_PAGE = """<html><body><table>
<thead><tr><th>Year</th></tr></thead>
<tbody>
<tr><td><a class="ico zip" title="2011" href="archive/f2011.zip">z</a></td></tr>
<tr><td><a class="ico zip" title="2012" href="archive/f2012.zip">z</a></td></tr>
<tr><td><a class="ico zip" title="2019ER" href="archive/f2019.zip">z</a></td></tr>
<tr><td><a class="ico zip" title="2020" href="/abs/f2020.zip">z</a></td></tr>
<tr><td><a class="ico  zip" title="2021" href="archive/f2021.zip">z</a></td></tr>
<tr><td><a class="ico zip" title="2024" href="https://other.test/f2024.zip">z</a></td></tr>
<tr><td><a class="ico zip" title="2025" href="archive/f2025.zip">z</a></td></tr>
</tbody>
</table>
<table><tr><td><a class="ico zip" title="2013" href="second/f2013.zip">x</a></td></tr></table>
</body></html>"""

# The same anchors, but a comment shifts the body to node 4 of the first table.
SHIFTED_INDEX_PAGE = """<html><body><table><!-- note -->
<thead><tr><th>Year</th></tr></thead>
<tbody><tr><td><a class="ico zip" title="2014" href="f2014.zip">z</a></td></tr></tbody>
</table></body></html>"""

MIGRATION_PAGE = """<html><body><p>text</p>
<a href="/about">About</a>
<a data-entity-type="file">no link</a>
<a data-entity-type="file" href="../files/m&amp;s_0.xls">Statistics 0</a>
<a data-entity-type="file" href="/files/m_1.xls">Statistics 1</a>
</body></html>"""

RATE_PAGE = """<html><body>
<table class="rates">
<tr><td colspan="4"><p>Residential Electricity Rates in Maine</p></td></tr>
<tr><th>Delivery District</th><th>As of Jun 24, 2018*</th><th>Delivery</th><th>Supply Rate (cents/kWh)</th><th>Standard Offer (prior)</th></tr>
<tr><td>Central Maine Power</td><td></td><td>7.791</td><td>12.18</td><td>16.63</td></tr>
<tr><td>  Versant Power - BHD </td><td></td><td>6.387</td><td>12.85</td><td>n/a</td></tr>
<tr><td>Other Supplier</td><td></td><td>6.1</td><td>17.57</td><td>16.33</td></tr>
<tr><td>emera maine - short row</td><td></td></tr>
</table>
<table><tr><td><p>RESIDENTIAL ELECTRICITY RATES IN MAINE</p></td></tr>
<tr><th>District</th><th>Effective</th><th>Supply Rate</th></tr>
<tr><td>Central Maine Power</td><td></td><td>9.99</td></tr></table>
<table><tr><td><p>COMMERCIAL RATES</p></td></tr>
<tr><th>District</th><th>As of 2019-01-05</th><th>Supply Rate</th></tr>
<tr><td>Central Maine Power</td><td></td><td>9.99</td></tr></table>
<table><tr><td><p>RESIDENTIAL ELECTRICITY RATES IN MAINE</p></td></tr>
<tr><th>District</th><th>As of 1/5/2024</th><th>Supply Rate</th></tr>
<tr><td>Versant Power (MPS)</td><td></td><td>11.04</td></tr></table>
<table><tr><td><p>RESIDENTIAL ELECTRICITY RATES IN MAINE</p></td></tr>
<tr><th>District</th><th>As of sometime</th><th>Standard offer</th></tr>
<tr><td>Emera Maine</td><td></td><td>8.5</td></tr></table>
</body></html>"""


@pytest.fixture()
def page_frame(spark):
    def make(rows):
        return spark.createDataFrame(
            [(pid, url, html, dt.datetime(2024, 1, 1)) for pid, url, html in rows],
            "page_id bigint, url string, html string, fetched_at timestamp",
        )

    return make


def test_sales_archive_links_reads_node_three_of_first_table(page_frame):
    df = page_frame([(1, BASE, INDEX_PAGE), (2, BASE, SHIFTED_INDEX_PAGE)])
    got = sorted(tuple(r) for r in pages.sales_archive_links(df, 2012, 2024).collect())
    assert got == [
        (1, 2012, "https://example.test/survey/annual/archive/f2012.zip"),
        (1, 2020, "https://example.test/abs/f2020.zip"),
        (1, 2024, "https://other.test/f2024.zip"),
    ]


def test_migration_file_link_takes_first_file_anchor_with_href(page_frame):
    df = page_frame([(7, "https://example.test/a/b/page", MIGRATION_PAGE), (8, BASE, "<p>none</p>")])
    got = [tuple(r) for r in pages.migration_file_link(df).collect()]
    assert got == [(7, "https://example.test/a/files/m&s_0.xls")]


def test_anchor_inventory_keeps_every_anchor_in_order(page_frame):
    df = page_frame([(7, "https://example.test/a/b/page", MIGRATION_PAGE)])
    rows = pages.page_anchor_inventory(df).orderBy("position").collect()
    assert [r.position for r in rows] == [0, 1, 2, 3]
    assert rows[0].href == "/about" and rows[0].url == "https://example.test/about"
    assert rows[1].href is None and rows[1].url is None and rows[1].entity_type == "file"
    assert rows[2].href == "../files/m&s_0.xls"


def test_rate_tables_and_scraped_rates(page_frame):
    df = page_frame([(3, BASE, RATE_PAGE), (4, BASE, RATE_PAGE)])
    raw = sorted(tuple(r) for r in pages.rate_tables_from_pages(df).filter("page_id = 3").collect())
    assert raw == [
        (3, 0, "Jun 24, 2018", "Central Maine Power", "16.63"),
        (3, 0, "Jun 24, 2018", "emera maine - short row", None),
        (3, 3, "1/5/2024", "Versant Power (MPS)", "11.04"),
        (3, 4, "sometime", "Emera Maine", "8.5"),
    ]
    rates = sorted(tuple(r) for r in pages.scraped_rates(pages.rate_tables_from_pages(df)).collect())
    # Both fetches give rows; the 2024 table is past the last year and 'sometime' is no date.
    assert rates == sorted(
        [
            (dt.date(2018, 6, 24), "Central Maine Power", 0.166),
            (dt.date(2018, 6, 24), "emera maine - short row", None),
        ]
        * 2
    )


def test_padded_district_name_is_not_a_district_row(page_frame):
    df = page_frame([(3, BASE, RATE_PAGE)])
    names = [r.utility for r in pages.rate_tables_from_pages(df).collect()]
    assert "Versant Power - BHD" not in names


def test_latest_page_per_url(spark):
    rows = [
        (1, "u1", "a", dt.datetime(2024, 1, 1)),
        (2, "u1", "b", dt.datetime(2024, 2, 1)),
        (3, "u1", "c", dt.datetime(2024, 2, 1)),
        (4, "u2", "d", dt.datetime(2023, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, fetched_at timestamp")
    got = sorted(tuple(r)[:3] for r in pages.latest_page_per_url(df).collect())
    assert got == [(3, "u1", "c"), (4, "u2", "d")]


def test_tables_without_date_text_give_no_rows(page_frame):
    table = """<table><tr><td><p>RESIDENTIAL ELECTRICITY RATES IN MAINE</p></td></tr>
    <tr><th>District</th>{}<th>Supply Rate</th></tr><tr><td>Emera Maine</td><td></td><td>8.5</td><td>9.5</td></tr></table>"""
    headers = ["<th>As of</th>", "<th>As of</th><th>As of 1/5/2024</th>", "<th>As of 1/5/2024</th>", "<th>As of 1/5/2024</th><th>As of</th>"]
    df = page_frame([(i, BASE, table.format(h)) for i, h in enumerate(headers)])
    got = sorted((r.page_id, r.as_of_text, r.rate_text) for r in pages.rate_tables_from_pages(df).collect())
    assert got == [(2, "1/5/2024", "8.5"), (3, "1/5/2024", "9.5")]
