"""Staging rules on sheet rows built here (made-up suppliers and values), including odd cells."""

import datetime as dt

from tariffwise.plans import staging

ROW_SCHEMA = "path string, sheet string, sheet_no int, row_no bigint, cells array<string>"
HEADER = ["Data Year", "Utility Number", "Utility Name", "Part", "Service Type", "Data Type", "State", "Ownership", "BA Code"]


def sheet(spark, path, header, rows, sheet_name="Sales"):
    data = [(path, sheet_name, 0, 0, ["title"]), (path, sheet_name, 0, 1, [None]), (path, sheet_name, 0, 2, header)]
    data += [(path, sheet_name, 0, 3 + i, cells) for i, cells in enumerate(rows)]
    return spark.createDataFrame(data, ROW_SCHEMA)


def test_measure_cells_year_cells_and_layouts(spark):
    std = HEADER + ["m"] * 9
    ids = ["1001", "Alpha Power", "A", "Energy", "O", "ME", "Retail Power Marketer", "ISNE"]
    rows = sheet(
        spark,
        "landing/eia861_2019_copy/Sales_Ult_Cust_2020.xlsx",
        std,
        [
            ["2020", *ids, ".", None, "NaN", "5", " 42 ", "1,234", None, None, None],
            ["2020.0", *ids, "1", "2", "3", "4", "5", "6", "7", "8", "9"],
            ["2020.5", *ids, "1", "2", "3", "4", "5", "6", "7", "8", "9"],
            ["Total", None, None, None, None, None, None, None, None, "1", "2", "3", "4", "5", "6", "7", "8", "9"],
        ],
    )
    staged = staging.stage_sales(rows).collect()
    assert len(staged) == 6  # two kept rows x three tiers; the blank industrial tier is kept
    first = [r for r in staged if r.revenue is None and r.customer_type == "RESIDENTIAL"][0]
    assert (first.revenue, first.sales_kwh, first.customers) == (None, None, None)
    commercial = [r for r in staged if r.customer_type == "COMMERCIAL" and r.sales_kwh == 42000.0][0]
    assert commercial.revenue == 5000.0 and commercial.customers is None
    industrial = [r for r in staged if r.customer_type == "INDUSTRIAL" and r.revenue is None]
    assert len(industrial) == 1
    assert {r.year for r in staged} == {2020} and {r.ba_code for r in staged} == {"ISNE"}
    rejects = sorted((r.position, r.value) for r in staging.sales_cell_rejects(rows).collect())
    assert rejects == [(9, "."), (11, "NaN"), (14, "1,234")]
    report = staging.sales_layout_report(rows).first()
    assert (report.file_year, report.layout, report.header_width, report.data_rows, report.dropped_rows, report.year_mismatch) == (
        2020, "standard", 18, 2, 2, False
    )


def test_no_ba_code_and_short_form_layouts(spark):
    header_2012 = HEADER[:8] + ["m"] * 9 + ["Check"]
    r2012 = ["2012", "7", "Beta", "A", "Energy", "O", "ME", "Retail", "1", "2", "3", "4", "5", "6", "7", "8", "9", "999"]
    header_2019 = HEADER + ["Short Form"] + ["m"] * 9
    r2019 = ["2019", "8", "Gamma", "A", "Energy", "O", "ME", "Retail", "NBSO", "Y", "1", "2", "x", "4", "5", "6", "7", "8", "9"]
    rows = sheet(spark, "a/Sales_Ult_Cust_2012.xls", header_2012, [r2012]).unionByName(
        sheet(spark, "b/Sales_Ult_Cust_2019.xlsx", header_2019, [r2019])
    )
    staged = {(r.year, r.customer_type): r for r in staging.stage_sales(rows).collect()}
    assert staged[(2012, "RESIDENTIAL")].ba_code is None
    assert staged[(2012, "RESIDENTIAL")].revenue == 1000.0
    assert staged[(2012, "INDUSTRIAL")].customers == 9.0
    assert staged[(2019, "RESIDENTIAL")].ba_code == "NBSO"
    assert staged[(2019, "RESIDENTIAL")].revenue == 1000.0 and staged[(2019, "RESIDENTIAL")].customers is None
    rejects = [(r.path, r.position, r.tier, r.measure) for r in staging.sales_cell_rejects(rows).collect()]
    assert rejects == [("b/Sales_Ult_Cust_2019.xlsx", 12, "RESIDENTIAL", "customers")]


def test_migration_sheet_blank_date_header_and_share_columns(spark):
    header = [None] + sum(([f"{d} {c} CEP", f"{d} {c} Total", f"% {d} {c}"] for d in ("BHD", "CMP", "MPS") for c in ("Small", "Medium", "Large", "Total")), [])
    values = ["40939"] + [str(i) for i in range(1, 37)]
    rows = [
        ("w.xls", "Load", 2, 0, ["Competitive load"]),
        ("w.xls", "Load", 2, 3, ["Released 2020-01"] + [None] * 36),
        ("w.xls", "Load", 2, 4, header),
        ("w.xls", "Load", 2, 5, values),
        ("w.xls", "Load", 2, 6, ["2012-02-29 00:00:00", None] + ["1"] * 35),
        ("w.xls", "Load", 2, 7, ["note", "x"] + [None] * 35),
    ]
    df = staging.stage_load(spark.createDataFrame(rows, ROW_SCHEMA)).collect()
    by = {(r.date, r.utility, r.customer_class): (r.cep_load_mwh, r.total_class_load_mwh) for r in df}
    assert len(df) == 12  # the row with an empty second cell is dropped
    day = dt.date(2012, 1, 31)
    # After dropping share columns: BHD small 1,2 medium 4,5 ... CMP small at kept cells 9,10.
    assert by[(day, "BANGOR HYDRO DISTRICT", "SMALL")] == (1.0, 2.0)
    assert by[(day, "BANGOR HYDRO DISTRICT", "MEDIUM")] == (4.0, 5.0)
    assert by[(day, "CENTRAL MAINE POWER CO.", "SMALL")] == (13.0, 14.0)
    assert by[(day, "MAINE PUBLIC SERVICE", "MEDIUM")] == (28.0, 29.0)
    assert by[(None, "MAINE PUBLIC SERVICE", "SMALL")] == (None, None)
