"""Delimited text and binary file scans on files written here (contents made up for the test)."""

import io
import os
import zipfile
from collections import defaultdict

from tariffwise.sources.archives import unzip_members
from tariffwise.sources.csv import read_tsv
from tariffwise.sources.files import scan_files


def test_tsv_reads_strings_and_projects(spark, tmp_path):
    (tmp_path / "log.tsv").write_text("#LV_Name\tLV_Family\textra\nFalcon9-1D\t Falcon9 \tx\nR-7-1E\tR-7\ty\n")
    rows = read_tsv(spark, str(tmp_path), ["#LV_Name", "LV_Family"]).collect()
    assert sorted(tuple(r) for r in rows) == [("Falcon9-1D", " Falcon9 "), ("R-7-1E", "R-7")]


def test_scan_files_filters_names_and_keeps_bytes(spark, tmp_path):
    (tmp_path / "Sales_2020.xlsx").write_bytes(b"\x00\x01workbook")
    (tmp_path / "notes.txt").write_bytes(b"skip")
    sub = tmp_path / "sub"
    sub.mkdir()
    (sub / "Sales_2021.xlsx").write_bytes(b"deeper")
    flat = scan_files(spark, str(tmp_path), "Sales_*.xls*").collect()
    assert [(r.path.rsplit("/", 1)[-1], bytes(r.content)) for r in flat] == [("Sales_2020.xlsx", b"\x00\x01workbook")]
    deep = scan_files(spark, str(tmp_path), "Sales_*.xls*", recursive=True).collect()
    assert sorted(r.path.rsplit("/", 1)[-1] for r in deep) == ["Sales_2020.xlsx", "Sales_2021.xlsx"]


def test_members_keep_all_content_in_chunks_of_any_size(spark):
    members = {"a/Sales_Ult_Cust_2020.xlsx": os.urandom(2500), "Sales_Ult_Cust_2021.xls": b"", "Sales_Ult_Cust_2022.xls": b"z" * 2000}
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as out:  # stored as they are, so that a changed byte damages one member only
        for name, content in (members | {"notes.txt": b"skip"}).items():
            out.writestr(name, content)
    sound = packed.getvalue()
    # Deliberately corrupted bytes, made up for the test.
    damaged = sound.replace(b"z" * 2000, b"z" * 1999 + b"y")
    rows = [("sound.zip", sound), ("damaged.zip", damaged), ("page.zip", b"<html>"), ("none.zip", None)]
    archives = spark.createDataFrame(rows, "path string, content binary")
    for size, most in ((1000, 3), (2500, 1), (10_000, 1)):
        chunks, errors = defaultdict(dict), set()
        for r in unzip_members(archives, chunk_bytes=size).collect():
            if r.error is None:
                chunks[r.archive, r.member][r.chunk] = bytes(r.content)
            else:
                errors.add((r.archive, r.member))
        whole = {key: b"".join(parts[i] for i in range(len(parts))) for key, parts in chunks.items() if key not in errors}
        assert {name: content for (path, name), content in whole.items() if path == "sound.zip"} == members
        assert errors == {("damaged.zip", "Sales_Ult_Cust_2022.xls"), ("page.zip", None), ("none.zip", None)}
        assert len([key for key in whole if key[0] == "damaged.zip"]) == 2
        assert max(map(len, chunks.values())) == most
    assert unzip_members(archives.limit(0)).count() == 0
