"""Sinks: CSV export and table writes, plus the shared working folder."""

from tarmac.sinks.files import read_csv_export, shared_dir, write_csv, write_table

__all__ = ["read_csv_export", "shared_dir", "write_csv", "write_table"]
