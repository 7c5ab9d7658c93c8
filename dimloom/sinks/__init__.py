"""Writing the warehouse: namespaces, target tables, upserts, appends and compaction."""

from dimloom.sinks.catalog import create_target_tables, ensure_database, qualified, table_location
from dimloom.sinks.writes import (
    append_new_keys,
    append_table,
    compact_table,
    file_sizes,
    merge_metrics,
    replace_table,
    upsert_table,
)

__all__ = [
    "create_target_tables",
    "ensure_database",
    "qualified",
    "table_location",
    "append_new_keys",
    "append_table",
    "compact_table",
    "file_sizes",
    "merge_metrics",
    "replace_table",
    "upsert_table",
]
