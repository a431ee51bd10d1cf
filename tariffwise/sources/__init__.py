"""Readers: staged Parquet tables, rate schedule CSV, JSON records, web pages, archives and workbooks."""
