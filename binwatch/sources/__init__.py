"""Sources and sinks: Parquet folders, the raw cell export, JDBC catalogs and result tables."""

from binwatch.sources.tables import (
    Catalog,
    new_work_dir,
    read_catalog,
    read_cells,
    read_log,
    read_table,
    shared_dir,
    table_path,
)

__all__ = [
    "Catalog",
    "new_work_dir",
    "read_catalog",
    "read_cells",
    "read_log",
    "read_table",
    "shared_dir",
    "table_path",
]
