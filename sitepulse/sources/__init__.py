"""Sources (declared-schema readers) and sinks (table writers)."""

from sitepulse.sources.catalog import (
    SchemaMismatch,
    Sources,
    conform,
    load_catalog,
    read_csv,
    read_parquet,
    read_source,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "Sources",
    "conform",
    "load_catalog",
    "read_csv",
    "read_parquet",
    "read_source",
    "table_path",
]
