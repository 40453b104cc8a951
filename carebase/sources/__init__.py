"""Readers for the raw extracts and writers for typed tables, rejects and layouts."""

from carebase.sources.tables import read_calls, read_table, table_path
from carebase.sources.sinks import latest_folder, new_run_id, read_latest, write_table, write_version

__all__ = ["latest_folder", "new_run_id", "read_calls", "read_latest", "read_table", "table_path", "write_table",
           "write_version"]
