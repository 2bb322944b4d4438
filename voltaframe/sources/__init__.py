"""Readers: landed tables, the raw extract text and archived result files."""

from voltaframe.sources.tables import load_table

__all__ = ["load_table"]
