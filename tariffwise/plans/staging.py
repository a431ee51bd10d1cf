"""Staging: raw sheet rows of the yearly sales and migration workbooks to tidy long tables.

Workbook rows arrive as ``(path, sheet, sheet_no, row_no, cells)`` with text cells. Each
layout rule is a column expression over the cell array, and each unpivot is one ``inline``
over the row, so a sheet row is read once however many output rows it gives. The only
shuffle joins each row to its own workbook's header (one row per workbook).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwise.config import (
    CUSTOMERS_SHEET,
    LOAD_SHEET,
    SALES_ID_COLUMNS,
    SALES_MEASURES,
    SALES_TIERS,
    MigrationSheetLayout,
    SalesSheetLayout,
)
from tariffwise.functions.dates import month_start, sheet_date
from tariffwise.functions.numbers import PLAIN_DECIMAL, to_number, whole_number
from tariffwise.operators.measures import with_group_values

STAGED_SALES_COLUMNS = (
    "year",
    "utility_number",
    "utility_name",
    "part",
    "service_type",
    "data_type",
    "state",
    "ownership",
    "ba_code",
    "revenue",
    "sales_kwh",
    "customers",
    "customer_type",
    "source_file",
)

LAYOUT_STANDARD = "standard"
LAYOUT_NO_BA_CODE = "no_ba_code"
LAYOUT_SHORT_FORM = "short_form"


def file_year(path: Column | str, layout: SalesSheetLayout = SalesSheetLayout()) -> Column:
    """Year in the workbook's file name (never a folder name); null when absent."""
    p = F.col(path) if isinstance(path, str) else path
    name = F.element_at(F.split(p, "/"), -1)
    found = F.regexp_extract(name, layout.file_year_pattern, 1)
    return F.when(found != "", found.cast("int"))


def layout_of(year: Column, layout: SalesSheetLayout = SalesSheetLayout()) -> Column:
    return (
        F.when(year.isin(*layout.no_ba_code_years), F.lit(LAYOUT_NO_BA_CODE))
        .when(year.isin(*layout.short_form_years), F.lit(LAYOUT_SHORT_FORM))
        .otherwise(F.lit(LAYOUT_STANDARD))
    )


def _sales_headers(rows: DataFrame, layout: SalesSheetLayout) -> DataFrame:
    """One row per workbook: header width and 0-based position of the extra 'Short Form' column (or -1)."""
    return rows.filter(
        (F.col("sheet_no") == layout.sheet_no) & (F.col("row_no") == layout.header_row)
    ).select(
        "path",
        F.size("cells").alias("header_width"),
        (F.array_position("cells", layout.short_form_header) - 1).alias("short_form_at"),
    )


def sales_data_rows(rows: DataFrame, layout: SalesSheetLayout = SalesSheetLayout()) -> DataFrame:
    """Data rows of the first sheet with their layout, year test and harmonised cells.

    Adds: file_year, layout, short_form_at (raw position of the dropped column, -1 if none),
    keep (the year test), cells18 (cells after the layout's column change).
    """
    body = rows.filter((F.col("sheet_no") == layout.sheet_no) & (F.col("row_no") >= layout.first_data_row))
    # Only layouts with an extra column need the workbook's header, so the header side holds
    # one small row per such workbook; one scan of the rows, joined to it (usually broadcast).
    needs_header = F.coalesce(file_year("path", layout).isin(*layout.short_form_years), F.lit(False))
    headers = _sales_headers(rows.filter(needs_header), layout).select("path", "short_form_at")
    with_header = body.join(headers, "path", "left")
    fy = file_year("path", layout)
    kind = layout_of(fy, layout)
    s = F.coalesce(F.col("short_form_at"), F.lit(-1))
    dropped = F.when(
        (kind == LAYOUT_SHORT_FORM) & (s >= 0),
        F.concat(F.slice("cells", 1, s), F.slice("cells", s + 2, F.greatest(F.size("cells"), F.lit(1)))),
    ).otherwise(F.col("cells"))
    return with_header.select(
        "path",
        "row_no",
        "cells",
        fy.alias("file_year"),
        kind.alias("layout"),
        F.when(kind == LAYOUT_SHORT_FORM, s).otherwise(F.lit(-1)).alias("short_form_at"),
        whole_number(F.get(F.col("cells"), 0), trim=False).alias("row_year"),
        dropped.alias("cells18"),
    ).withColumn("keep", F.col("row_year").isNotNull())


def _measure_start(kind: Column) -> Column:
    """Index of the first measure cell after the layout change: 8 without a BA code, else 9."""
    return F.when(kind == LAYOUT_NO_BA_CODE, F.lit(8)).otherwise(F.lit(9))


def _measure_cells(kind: Column, cells: Column) -> Column:
    """The nine measure cells of a harmonised row: three tiers of revenue, sales and customers."""
    return F.slice(cells, _measure_start(kind) + 1, 3 * len(SALES_TIERS))


def stage_sales(rows: DataFrame, layout: SalesSheetLayout = SalesSheetLayout()) -> DataFrame:
    """Long sales rows: one per utility record and customer tier, revenue in dollars, sales in kWh.

    Nothing is removed for repeating; a tier whose three measures are blank is still emitted.
    """
    data = sales_data_rows(rows, layout).filter(F.col("keep"))
    cells = F.col("cells18")
    no_ba = F.col("layout") == LAYOUT_NO_BA_CODE
    ids = [F.col("row_year").alias("year"), whole_number(F.get(cells, 1)).alias("utility_number")]
    ids += [F.get(cells, i).alias(name) for i, name in enumerate(SALES_ID_COLUMNS[:8]) if i >= 2]
    ids.append(F.when(no_ba, F.lit(None).cast("string")).otherwise(F.get(cells, 8)).alias("ba_code"))
    parsed = data.select(
        *ids,
        F.col("path").alias("source_file"),
        F.transform(_measure_cells(F.col("layout"), cells), to_number).alias("_m"),
    )
    scale = F.lit(layout.money_and_energy_scale)
    m = F.col("_m")
    tiers = F.array(
        *[
            F.struct(
                (F.get(m, 3 * t) * scale).alias("revenue"),
                (F.get(m, 3 * t + 1) * scale).alias("sales_kwh"),
                F.get(m, 3 * t + 2).alias("customers"),
                F.lit(tier).alias("customer_type"),
            )
            for t, tier in enumerate(SALES_TIERS)
        ]
    )
    id_names = ["year", "utility_number", *SALES_ID_COLUMNS[2:]]
    return parsed.select(*id_names, "source_file", F.inline(tiers)).select(*STAGED_SALES_COLUMNS)


def sales_cell_rejects(rows: DataFrame, layout: SalesSheetLayout = SalesSheetLayout()) -> DataFrame:
    """Measure cells of kept data rows that are not blank yet fail number parsing, with their raw position."""
    data = sales_data_rows(rows, layout).filter(F.col("keep"))
    cells = data.select(
        "path",
        "row_no",
        "short_form_at",
        _measure_start(F.col("layout")).alias("_first"),
        F.posexplode(_measure_cells(F.col("layout"), F.col("cells18"))).alias("_i", "value"),
    )
    text = F.trim(F.col("value"))
    bad = F.col("value").isNotNull() & (text != "") & ~text.rlike(PLAIN_DECIMAL)
    at = F.col("_first") + F.col("_i")
    s = F.col("short_form_at")
    tier_names = F.array(*[F.lit(t) for t in SALES_TIERS])
    measure_names = F.array(*[F.lit(m) for m, _ in SALES_MEASURES])
    return cells.filter(bad).select(
        "path",
        "row_no",
        F.when((s >= 0) & (at >= s), at + 1).otherwise(at).cast("int").alias("position"),
        F.get(tier_names, F.floor(F.col("_i") / 3).cast("int")).alias("tier"),
        F.get(measure_names, (F.col("_i") % 3).cast("int")).alias("measure"),
        "value",
    )


def sales_layout_report(rows: DataFrame, layout: SalesSheetLayout = SalesSheetLayout()) -> DataFrame:
    """Per workbook: layout, header width, kept and dropped data rows, and whether a kept year disagrees."""
    first_sheet = F.col("sheet_no") == layout.sheet_no
    is_header = first_sheet & (F.col("row_no") == layout.header_row)
    is_body = first_sheet & (F.col("row_no") >= layout.first_data_row)
    row_year = whole_number(F.get(F.col("cells"), 0), trim=False)
    fy = file_year("path", layout)
    per_path = rows.groupBy("path").agg(
        F.max(F.when(is_header, F.size("cells"))).alias("header_width"),
        F.count(F.when(is_body & row_year.isNotNull(), F.lit(1))).alias("data_rows"),
        F.count(F.when(is_body & row_year.isNull(), F.lit(1))).alias("dropped_rows"),
        F.max(F.when(is_body & row_year.isNotNull() & fy.isNotNull() & (row_year != fy), F.lit(True))).alias("_mismatch"),
    )
    year = file_year("path", layout)
    return per_path.select(
        "path",
        year.alias("file_year"),
        layout_of(year, layout).alias("layout"),
        F.col("header_width").cast("int").alias("header_width"),
        "data_rows",
        "dropped_rows",
        F.coalesce(F.col("_mismatch"), F.lit(False)).alias("year_mismatch"),
    )


def drop_blank_rows(rows: DataFrame, position: int) -> DataFrame:
    """Drop whole sheet rows whose cell at ``position`` is empty."""
    return rows.filter(F.get(F.col("cells"), position).isNotNull())


def drop_columns_matching(cells: Column, header: Column, prefix: str) -> Column:
    """The cells whose header cell does not start with ``prefix``; a missing header keeps its cell,
    so later cells never shift."""
    return F.filter(cells, lambda x, i: ~F.coalesce(F.get(header, i).startswith(prefix), F.lit(False)))


def migration_rows(rows: DataFrame, sheet: MigrationSheetLayout) -> DataFrame:
    """Monthly rows of one migration sheet, per workbook: path, row_no, date, district, class and values.

    Rows with an empty second cell are dropped; share columns (header starting with '%') are
    removed before cells are numbered, a blank header keeping its column.
    """
    mine = rows.filter(F.col("sheet") == sheet.sheet)
    headers = mine.filter(F.col("row_no") == sheet.header_row).select(
        "path", F.col("cells").alias("_header")
    )
    body = drop_blank_rows(mine.filter(F.col("row_no") > sheet.header_row), 1)
    joined = body.join(headers, "path", "left")
    header = F.coalesce(F.col("_header"), F.array().cast("array<string>"))
    kept = drop_columns_matching(F.col("cells"), header, sheet.share_prefix)
    cep, total = sheet.value_columns
    blocks = F.array(
        *[
            F.struct(
                to_number(F.get(F.col("_kept"), at)).alias(cep),
                to_number(F.get(F.col("_kept"), at + 1)).alias(total),
                F.lit(district).alias("utility"),
                F.lit(cls).alias("customer_class"),
            )
            for district, cls, at in sheet.blocks
        ]
    )
    return joined.select("path", "row_no", F.col("cells"), kept.alias("_kept")).select(
        "path",
        "row_no",
        sheet_date(F.get(F.col("_kept"), 0)).alias("date"),
        F.inline(blocks),
    )


def stage_load(rows: DataFrame) -> DataFrame:
    """Monthly competitive and total load per district and class, from the Load sheet of every release."""
    return migration_rows(rows, LOAD_SHEET).select("date", "cep_load_mwh", "total_class_load_mwh", "utility", "customer_class")


def stage_customers(rows: DataFrame) -> DataFrame:
    """Monthly competitive and total customers per district and class, from the Customers sheet."""
    return migration_rows(rows, CUSTOMERS_SHEET).select("date", "cep_customers", "total_customers", "utility", "customer_class")


def release_of_workbooks(rows: DataFrame, sheet: MigrationSheetLayout = LOAD_SHEET) -> DataFrame:
    """Release month ('yyyy-MM') of each workbook, read above the header of the given sheet."""
    marker = sheet.release_marker
    found = F.regexp_extract(F.get(F.col("cells"), 0), f"{marker}([0-9]{{4}}-[0-9]{{2}})", 1)
    return (
        rows.filter((F.col("sheet") == sheet.sheet) & (F.col("row_no") < sheet.header_row))
        .groupBy("path")
        .agg(F.max(F.when(found != "", found)).alias("release"))
    )


def latest_load_by_release(rows: DataFrame) -> DataFrame:
    """For every district, month and class, the load rows of the latest release that publishes it.

    A missing release counts as earliest; equal releases go to the greatest path.
    """
    load = migration_rows(rows, LOAD_SHEET).filter(F.col("date").isNotNull())
    releases = release_of_workbooks(rows)
    tagged = load.join(releases, "path", "left").withColumn("month", month_start("date"))
    ranked = tagged.withColumn("_rank", F.struct(F.col("release").isNotNull(), F.col("release"), F.col("path")))
    best = with_group_values(ranked, ["utility", "month", "customer_class"], F.max("_rank").alias("_best"))
    return best.filter(F.col("_rank") == F.col("_best")).select(
        "month", "utility", "customer_class", "cep_load_mwh", "total_class_load_mwh", "release", "path"
    )


def load_restatements(rows: DataFrame) -> DataFrame:
    """District months published in two or more releases, with the range of competitive load values."""
    load = migration_rows(rows, LOAD_SHEET).filter(F.col("date").isNotNull())
    grouped = load.groupBy("utility", month_start("date").alias("month"), "customer_class").agg(
        F.countDistinct("path").alias("releases"),
        F.min("cep_load_mwh").alias("min_cep"),
        F.max("cep_load_mwh").alias("max_cep"),
    )
    return grouped.filter(F.col("releases") >= 2).withColumn("spread", F.col("max_cep") - F.col("min_cep"))
