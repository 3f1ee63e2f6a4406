"""Readers and writers: Parquet tables, text exports, delimited files, workbooks."""

from flatstar.sources.tables import read_table

__all__ = ["read_table"]
