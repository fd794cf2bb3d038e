"""Table readers, the landing-file parser and table sinks."""

from tideline.sources.tables import read_table, table_path, try_read_table

__all__ = ["read_table", "table_path", "try_read_table"]
