"""Table schemas, readers and writers."""

from hisaab.sources.schemas import TABLES
from hisaab.sources.storage import (append_new_rows, check_not_input, latest_version, next_version,
                                    read_if_exists, read_stored, write_snapshot)
from hisaab.sources.tables import (conform, conform_table, empty_table, read_stream, read_table,
                                   stored_columns, table_path)

__all__ = ["TABLES", "append_new_rows", "check_not_input", "conform", "conform_table", "empty_table",
           "latest_version", "next_version", "read_if_exists", "read_stored", "read_stream",
           "read_table", "stored_columns", "table_path", "write_snapshot"]
