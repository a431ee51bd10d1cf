"""Survey archives to workbook members.

Each archive is one row ``(path, content)``. The task that opens it yields the members whose file
name matches the pattern, in any subfolder of the archive, as numbered chunks of bounded size. So a
member may be larger than a binary cell or a task's memory. What can't be read is reported instead of failing the job:
a damaged member gives a row with its error, after the chunks read before the damage, and the
archive's other members are still read; a damaged archive gives a single row without a member.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tariffwise.sources.workbooks import UNREADABLE, open_zip

COLUMNS = ["archive", "member", "chunk", "content", "error"]
MEMBER_SCHEMA = "archive string, member string, chunk long, content binary, error string"
# Yearly sales workbooks inside the survey archives.
SALES_MEMBER_PATTERN = r"Sales_Ult_Cust_[0-9]{4}\.xls"
CHUNK_BYTES = 64 * 1024 * 1024


def _chunks(path: str, content: bytes | None, pattern: str, chunk_bytes: int) -> Iterator[tuple]:
    try:
        with open_zip(content) as archive:
            for info in archive.infolist():
                if info.is_dir() or not re.search(pattern, info.filename.rsplit("/", 1)[-1]):
                    continue
                try:
                    with archive.open(info) as member:
                        number, chunk = 0, member.read(chunk_bytes)
                        while chunk or number == 0:  # an empty member has one empty chunk
                            yield path, info.filename, number, chunk, None
                            number, chunk = number + 1, member.read(chunk_bytes)
                except UNREADABLE as exc:
                    yield path, info.filename, None, None, f"{type(exc).__name__}: {exc}"
    except UNREADABLE as exc:
        yield path, None, None, None, f"{type(exc).__name__}: {exc}"


def unzip_members(archives: DataFrame, pattern: str = SALES_MEMBER_PATTERN, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of the matching members of each archive, numbered from 0, and a row for each error.

    A member's content is that of its chunks in order, if it has no row with an error.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in _chunks(path, content, pattern, chunk_bytes):
                    yield pd.DataFrame([row], columns=COLUMNS).astype({"chunk": "Int64"})

    return archives.select("path", "content").mapInPandas(run, MEMBER_SCHEMA)
