"""Typed scans of the attendance tables and the raw request folder."""

from rollcall.sources.tables import SCHEMAS, TableSource, read_table

__all__ = ["SCHEMAS", "TableSource", "read_table"]
