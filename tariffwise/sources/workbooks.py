"""Spreadsheet workbooks (Office Open XML) to sheet rows of text cells.

Executors read each workbook with ``zipfile`` and ``xml.etree`` and yield one row per sheet
row: ``(path, sheet, sheet_no, row_no, cells)``. Cells are text as stored: shared and inline
strings, numbers as written, cached values of formulas, booleans as TRUE/FALSE. Blank cells
are null and every row is padded to the width that its sheet declares, so cell positions never
shift. Only the requested sheets are parsed, row by row, and rows are yielded in bounded batches.
A workbook that can't be read gives one row with the error instead of failing the job.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
import zlib
from collections.abc import Collection, Iterator, Sequence
from functools import cache
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame

SHEET_ROW_SCHEMA = "path string, sheet string, sheet_no int, row_no bigint, cells array<string>, error string"
#: What reading a damaged archive or workbook raises.
UNREADABLE = (
    zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, ET.ParseError,
    OSError, EOFError, ValueError, LookupError, RuntimeError,
)
ROWS_PER_BATCH = 5000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ROW, _CELL, _VALUE = (_MAIN + tag for tag in ("row", "c", "v"))
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_DIMENSION = re.compile(rb"<(?:\w+:)?dimension\s[^>]*?ref=[\"']([A-Z0-9:]+)")


def open_zip(content: bytes | None) -> zipfile.ZipFile:
    """Open an archive or workbook; BadZipFile if it is damaged.

    An archive that is cut short behind a member that is an archive itself, as workbooks are, would
    open as that member. Its contents then don't begin where the file does.
    """
    opened = zipfile.ZipFile(io.BytesIO(content or b""))
    if min((member.header_offset for member in opened.infolist()), default=0) > 0:
        raise zipfile.BadZipFile("File is cut short")
    return opened


def column_index(letters: str) -> int:
    """0-based column of a cell reference's letters: A is 0, Z is 25, AA is 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


@cache
def _column_of(letters: str) -> int | None:
    """Column of a cell reference's letters; None if they aren't A to Z."""
    return column_index(letters) if re.fullmatch("[A-Z]+", letters) else None


def _text(element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _elements(book: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """Elements of one kind in document order, each forgotten once the next is asked for."""
    with book.open(part) as stream:
        parents = []
        for event, element in ET.iterparse(stream, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == tag:
                yield element
                if parents:
                    parents[-1].clear()


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    part = "xl/sharedStrings.xml"
    return [_text(si) for si in _elements(book, part, f"{_MAIN}si")] if part in book.namelist() else []


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part name) in workbook order."""
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), part))
    return out


def _cell_value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return None if inline is None else _text(inline)
    value = cell.findtext(_VALUE)
    if not value:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "b":
        return "TRUE" if value.strip() == "1" else "FALSE"
    return value


def _width(dimension: str | None) -> int | None:
    if not dimension:
        return None
    last = dimension.split(":")[-1]
    m = _CELL_REF.match(last)
    return column_index(m.group(1)) + 1 if m else None


def _declared_width(book: zipfile.ZipFile, part: str) -> int:
    """Width by the sheet's dimension, which stands ahead of its rows if it is stated at all; else 0."""
    with book.open(part) as stream:
        found = _DIMENSION.search(stream.read(1 << 16))
    return _width(found.group(1).decode()) or 0 if found else 0


def read_sheet_rows(content: bytes | None, wanted: Collection[str] | None, first_only: bool) -> Iterator[tuple[str, int, int, list]]:
    """(sheet, sheet_no, row_no, cells) for the wanted sheets of one workbook."""
    with open_zip(content) as book:
        shared = _shared_strings(book)
        for sheet_no, (name, part) in enumerate(_sheets(book)):
            if first_only and sheet_no > 0:
                break
            if wanted is not None and name not in wanted:
                continue
            width, next_row = _declared_width(book, part), 0
            for row in _elements(book, part, _ROW):
                r = row.get("r")
                row_no = int(r) - 1 if r else next_row
                next_row = row_no + 1
                cells: list[str | None] = []
                for cell in row.iter(_CELL):
                    place = cell.get("r", "")
                    letters = place.rstrip("0123456789")
                    col = _column_of(letters) if letters != place else None
                    if col is not None and col > len(cells):
                        cells += [None] * (col - len(cells))
                    cells.append(_cell_value(cell, shared))
                yield name, sheet_no, row_no, cells + [None] * (width - len(cells))


def decode_workbooks(files: DataFrame, sheets: Sequence[str] | None = None, first_only: bool = False) -> DataFrame:
    """Sheet rows of every workbook in a (path, content) frame: the first sheet, or the named sheets.

    A workbook that turns out to be damaged ends with a row that holds only its path and the error.
    """
    wanted = set(sheets) if sheets is not None else None
    columns = ["path", "sheet", "sheet_no", "row_no", "cells", "error"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows_or_error(content, wanted, first_only)
                while out := [(path, *row) for row in islice(rows, ROWS_PER_BATCH)]:
                    yield pd.DataFrame(out, columns=columns)

    return files.select("path", "content").mapInPandas(run, SHEET_ROW_SCHEMA)


def sheet_rows_or_error(content: bytes | None, wanted: Collection[str] | None, first_only: bool) -> Iterator[tuple]:
    """Rows of read_sheet_rows with a null error, or with the error alone where reading stops."""
    try:
        for row in read_sheet_rows(content, wanted, first_only):
            yield *row, None
    except UNREADABLE as exc:
        yield None, None, None, None, f"{type(exc).__name__}: {exc}"


MIGRATION_SHEETS = ("Customers", "Load")


def decode_sales_workbooks(files: DataFrame) -> DataFrame:
    """First sheet of every yearly sales workbook."""
    return decode_workbooks(files, first_only=True)


def decode_migration_workbooks(files: DataFrame) -> DataFrame:
    """The Customers and Load sheets of every migration workbook, decoded once."""
    return decode_workbooks(files, sheets=MIGRATION_SHEETS)
