"""Table sources and sinks."""

from churnscope.sources.schemas import TABLE_SCHEMAS
from churnscope.sources.sinks import output_path, shared_dir, write_parquet
from churnscope.sources.tables import MissingColumnsError, load_table, load_tables, table_summary

__all__ = [
    "TABLE_SCHEMAS",
    "MissingColumnsError",
    "load_table",
    "load_tables",
    "table_summary",
    "output_path",
    "shared_dir",
    "write_parquet",
]
