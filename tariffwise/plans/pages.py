"""Link finders and the default-rate scraper over fetched pages.

All selection happens in Spark over the element rows of ``tariffwise.sources.html``:
anchors are filtered by attribute, tables by their caption paragraph and headers, and the
rate column is found with array functions over the header texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwise.config import RatePageRules
from tariffwise.functions.dates import parse_date, through_year
from tariffwise.functions.text import clean_text, leading_rate
from tariffwise.sources.html import page_anchors, page_table_rows

INDEX_TABLE_NODE = 3
ARCHIVE_CLASS = "ico zip"
FILE_ENTITY = "file"


def page_anchor_inventory(pages: DataFrame) -> DataFrame:
    """Every link on every page with its attributes and absolute URL."""
    return page_anchors(pages).select(
        "page_id", "position", "href", "url", "class_attr", "title_attr", "entity_type"
    )


def archive_links(
    pages: DataFrame,
    css_class: str = ARCHIVE_CLASS,
    start_year: int = 2012,
    end_year: int = 2024,
    node: int = INDEX_TABLE_NODE,
) -> DataFrame:
    """Anchors of an exact class whose title is a year in range, inside one child node of the first table."""
    anchors = page_anchors(pages)
    year = F.when(F.col("title_attr").rlike(r"^[0-9]+$"), F.col("title_attr").try_cast("int"))
    return (
        anchors.filter((F.col("first_table_node") == node) & (F.col("class_attr") == css_class))
        .withColumn("year", year)
        .filter(F.col("year").between(start_year, end_year))
        .select("page_id", "year", "url")
    )


def sales_archive_links(pages: DataFrame, start_year: int = 2012, end_year: int = 2024) -> DataFrame:
    """Yearly survey archive links: 'ico zip' anchors with a year title, inside node 3 of the first table."""
    return archive_links(pages, ARCHIVE_CLASS, start_year, end_year, INDEX_TABLE_NODE)


def first_link(pages: DataFrame, attr: str, value: str) -> DataFrame:
    """Per page, the first anchor in document order with ``attr`` equal to ``value`` and an href."""
    matching = page_anchors(pages).filter(
        (F.col("attributes")[attr] == F.lit(value)) & F.col("href").isNotNull()
    )
    return matching.groupBy("page_id").agg(F.min_by("url", "position").alias("url"))


def migration_file_link(pages: DataFrame) -> DataFrame:
    """The first file anchor with an href on each page, as an absolute URL."""
    return first_link(pages, "data-entity-type", FILE_ENTITY)


def rate_tables_from_pages(pages: DataFrame, rules: RatePageRules = RatePageRules()) -> DataFrame:
    """Raw district rows of residential default-rate tables, with the table's effective-date text.

    A table whose first date header has no date text gives no rows, whatever later headers hold.
    """
    tables = page_table_rows(pages, rules.title, "|".join(rules.district_prefixes))
    headers = F.col("headers")
    marker = rules.date_header
    date_header = F.get(F.filter(headers, lambda h: h.contains(marker)), 0)
    as_of_text = clean_text(F.regexp_replace(F.regexp_extract(date_header, f"(?s){marker} (.*)", 1), r"\*", ""))
    rate_column = F.array_max(
        F.transform(headers, lambda h, i: F.when(h.rlike(f"(?i)({rules.rate_header_pattern})"), i))
    )
    dated = tables.filter(date_header.contains(f"{marker} "))
    rated = dated.select("page_id", "table_no", as_of_text.alias("as_of_text"), rate_column.alias("_rate_col"), "rows")
    rows = rated.filter(F.col("_rate_col").isNotNull()).select("*", F.inline("rows"))
    return rows.select(
        "page_id",
        "table_no",
        "as_of_text",
        clean_text(F.get(F.col("cells"), 0)).alias("utility"),
        clean_text(F.get(F.col("cells"), F.col("_rate_col"))).alias("rate_text"),
    )


def scraped_rates(raw_rows: DataFrame, rules: RatePageRules = RatePageRules()) -> DataFrame:
    """Rate schedule from scraped rows: parsed effective date, rate in dollars per kWh, up to a last year."""
    parsed = raw_rows.select(
        parse_date("as_of_text", rules.date_formats).alias("start_date"),
        F.col("utility"),
        leading_rate("rate_text").alias("std_offer_rate"),
    )
    return parsed.filter(F.col("start_date").isNotNull() & through_year("start_date", rules.end_year))


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """The most recent fetch of each URL (ties to the larger page id); combined on the map side."""
    latest = pages.groupBy("url").agg(
        F.max_by(
            F.struct("page_id", "html", "fetched_at"), F.struct("fetched_at", "page_id")
        ).alias("_latest")
    )
    return latest.select(
        F.col("_latest.page_id").alias("page_id"),
        "url",
        F.col("_latest.html").alias("html"),
        F.col("_latest.fetched_at").alias("fetched_at"),
    )


