"""Sources and sinks: Parquet tables, text, CSV, literal rows, SQL views and writers."""

from stresslens.sources.sinks import (
    fingerprint,
    fingerprinted,
    read_csv_back,
    read_part,
    same_rows,
    write_csv,
    write_parquet,
    write_split,
)
from stresslens.sources.tables import drop_header, from_rows, read_csv, read_lines, read_table, run_sql

__all__ = [
    "drop_header",
    "fingerprint",
    "fingerprinted",
    "from_rows",
    "read_csv",
    "read_csv_back",
    "read_lines",
    "read_part",
    "read_table",
    "run_sql",
    "same_rows",
    "write_csv",
    "write_parquet",
    "write_split",
]
