"""Readers for the feeds: delimited export files, tables and relational databases."""
from ledgerforge.sources.files import read_agency_directory, read_export, write_export
from ledgerforge.sources.tables import read_day, read_table, workspace

__all__ = [
    "read_agency_directory",
    "read_day",
    "read_export",
    "read_table",
    "workspace",
    "write_export",
]
