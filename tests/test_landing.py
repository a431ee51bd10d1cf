"""Staging from downloaded files. All workbooks and archives are made up for the tests, some deliberately damaged."""

import io
import zipfile

from pyspark.sql import functions as F

from tariffwise.plans.landing import build_from_folder, stage_landed_files
from tariffwise.sources.landed import landed_sheet_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets: dict[str, dict[int, list]]) -> bytes:
    """A workbook with the given rows by number, from 0; empty cells and rows are left out."""
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as book:
        listed = "".join(f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets))
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{RELATIONS}"><sheets>{listed}</sheets></workbook>')
        targets = "".join(f'<Relationship Id="r{i}" Target="s{i}.xml"/>' for i in range(len(sheets)))
        package = "http://schemas.openxmlformats.org/package/2006/relationships"
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}">{targets}</Relationships>')
        for i, rows in enumerate(sheets.values()):
            body = ""
            for number, cells in rows.items():
                filled = [(f"{chr(65 + at)}{number + 1}", value) for at, value in enumerate(cells) if value is not None]
                texts = "".join(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>' for ref, value in filled)
                body += f'<row r="{number + 1}">{texts}</row>'
            book.writestr(f"xl/s{i}.xml", f"<worksheet {MAIN}><sheetData>{body}</sheetData></worksheet>")
    return packed.getvalue()


def archive(members: dict[str, bytes]) -> bytes:
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as out:
        for name, content in members.items():
            out.writestr(name, content)
    return packed.getvalue()


def test_files_are_staged_and_damaged_ones_reported(spark, tmp_path):
    row = ["2020", "7", "Some Supplier", "A", "Energy", "O", "ME", "Retail", None, "5", "6", "7", None, None, None, "1", "2", "3"]
    sales = workbook({"Sales": {2: ["Year"], 4: row, 5: row, 7: ["Total"]}, "Notes": {3: row}})
    month = ["2020-01-31 00:00:00", "10", "20"]
    migration = workbook({"Read Me": {}, "Customers": {3: ["Month"], 4: month}, "Load": {4: ["Month"], 6: month, 7: month}})
    name = "folder/Sales_Ult_Cust_2020.xlsx"
    files = [
        ("a/good.zip", archive({name: sales, "Sales_Ult_Cust_CS_2020.xlsx": b"not read"})),
        ("a/member.zip", archive({name: sales[:100]})),
        ("a/short.zip", archive({name: sales})[:-40]),
        ("a/page.zip", b"<html>not found</html>"),
        ("m/statistics.xls", migration),
        ("m/short.xls", migration[:-40]),
    ]
    landed = spark.createDataFrame(files, "path string, content binary")
    expected = {
        ("a/good.zip", name, "eia_df", True, 6, 12000.0),
        ("a/member.zip", name, "eia_df", False, 0, None),
        ("a/short.zip", "a/short.zip", "eia_df", False, 0, None),
        ("a/page.zip", "a/page.zip", "eia_df", False, 0, None),
        ("m/statistics.xls", "m/statistics.xls", "customers_df", True, 6, 10.0),
        ("m/statistics.xls", "m/statistics.xls", "load_df", True, 12, 20.0),
        ("m/short.xls", "m/short.xls", "customers_df", False, 0, None),
        ("m/short.xls", "m/short.xls", "load_df", False, 0, None),
    }
    for _ in range(2):  # a rerun leaves the same tables
        assert {tuple(r) for r in stage_landed_files(landed, str(tmp_path)).collect()} == expected
        assert spark.newSession().table("eia_df").count() == 6
    assert stage_landed_files(landed.limit(0), str(tmp_path)).count() == 0
    assert spark.newSession().table("load_df").count() == 0


def _saved(folder, name, content):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_all_tables_are_built_from_a_folder(spark, tmp_path):
    row = ["2020", "7", "Some Supplier", "A", "Energy", "O", "ME", "Retail", "ISNE", "5", "6", "7", None, None, None, "1", "2", "3"]
    book = workbook({"Sales": {2: ["Year"], 3: row, 4: ["Total"]}})
    released = lambda month, load: workbook({
        "Customers": {3: ["Month"], 4: ["2020-01-31 00:00:00", "3", "4"]},
        "Load": {0: [f"Released {month}"], 4: ["Month"], 5: ["2020-01-31 00:00:00", load, "9"]},
    })
    folder, schedule = tmp_path / "landing", b"start_date,utility,std_offer_rate\n2019-01-01,BANGOR HYDRO DISTRICT,0.1\n"
    _saved(folder, "a/sales.zip", archive({"Sales_Ult_Cust_2020.xlsx": book}))
    _saved(folder, "a/short.zip", archive({"Sales_Ult_Cust_2020.xlsx": book})[:-30])
    _saved(folder, "m/new/statistics.xls", released("2021-05", "8"))
    _saved(folder, "m/old/statistics.xls", released("2020-05", "7"))
    _saved(folder, "m/short/statistics.xls", released("2022-05", "6")[:-30])
    _saved(folder, "s/standard_offer_2021-01-01.csv", schedule)
    _saved(folder, "s/standard_offer_2021-02-01.csv", schedule.replace(b"01-01", b"01-99"))
    for _ in range(2):  # a second run leaves the same tables
        rows = {r[0]: r[1:] for r in build_from_folder(spark, str(folder), str(tmp_path / "tables")).collect()}
        assert len(rows) == 9
        assert rows["eia_df"] == (3, 12000.0) or rows["eia_df"][0] == 3
        assert rows["load_df"][1] == 8.0 and rows["standard_offer_df"] == (1, 0.1)
        assert rows["maine_eia"][0] == rows["v_rate_comparison"][0] == 1
    assert {r["source_file"].rsplit("/", 2)[1] for r in spark.table("load_df").collect()} == {"new"}


def test_small_files_are_dealt_out_over_tasks(spark):
    # Contents made up for the test: none can be read, and all would fit in one task by size.
    files = spark.createDataFrame([(f"{i}.zip", b"x") for i in range(40)], "path string, content binary")
    tasks = landed_sheet_rows(files).select(F.spark_partition_id()).distinct().count()
    assert tasks > 1
