"""Reading raw extracts and writing layer tables."""

from spendscore.sources.tables import (
    csv_export,
    csv_scan,
    ensure_namespace,
    layer_path,
    read_table,
    table_overwrite,
    table_path,
    table_scan,
)

__all__ = [
    "csv_export",
    "csv_scan",
    "ensure_namespace",
    "layer_path",
    "read_table",
    "table_overwrite",
    "table_path",
    "table_scan",
]
