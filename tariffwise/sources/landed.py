"""Downloaded files to sheet rows: survey archives with yearly sales workbooks, and migration workbooks.

Workbooks are decoded inside the task that opened their archive, so none has to fit in a binary
cell of its own, and files that can't be read are reported as rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame

from tariffwise.session import dealt_out
from tariffwise.sources.archives import SALES_MEMBER_PATTERN
from tariffwise.sources.workbooks import MIGRATION_SHEETS, ROWS_PER_BATCH, UNREADABLE, open_zip, sheet_rows_or_error

SALES, MIGRATION = "sales", "migration"
COLUMNS = ["path", "workbook", "kind", "sheet", "sheet_no", "row_no", "cells", "error"]
SCHEMA = (
    "path string, workbook string, kind string, sheet string, sheet_no int, row_no bigint, cells array<string>, error string"
)


def _workbooks(path: str, content: bytes | None) -> Iterator[tuple[str, str, Callable[[], bytes | None]]]:
    """(name, kind, how to get the content) of each workbook in a file."""
    if not path.endswith(".zip"):
        yield path, MIGRATION, lambda: content
        return
    with open_zip(content) as archive:
        for member in archive.infolist():
            if re.search(SALES_MEMBER_PATTERN, member.filename.rsplit("/", 1)[-1]):
                yield member.filename, SALES, lambda: archive.read(member)


def _rows(path: str, content: bytes | None) -> Iterator[tuple]:
    try:
        for workbook, kind, get in _workbooks(path, content):
            error = None
            try:
                book = get()
            except UNREADABLE as exc:
                error = f"{type(exc).__name__}: {exc}"
            else:
                for *row, error in sheet_rows_or_error(book, None if kind == SALES else MIGRATION_SHEETS, kind == SALES):
                    if error is None:
                        yield path, workbook, kind, *row, None
            yield path, workbook, kind, None, None, None, None, error
    except UNREADABLE as exc:
        yield path, path, SALES, None, None, None, None, f"{type(exc).__name__}: {exc}"


def landed_sheet_rows(files: DataFrame) -> DataFrame:
    """Sheet rows of all workbooks in (path, content) files, each with its file, workbook and kind.

    After its rows, every workbook has one without a sheet, which holds the error if there was one.
    An archive that can't be opened counts as one damaged sales workbook of the same name.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = _rows(path, content)
                while out := list(islice(rows, ROWS_PER_BATCH)):
                    yield pd.DataFrame(out, columns=COLUMNS)

    # Decoding a file takes far longer than moving it, so files are dealt out over tasks.
    return dealt_out(files.select("path", "content"), "path").mapInPandas(run, SCHEMA)
