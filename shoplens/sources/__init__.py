"""Readers and writers: text lines, delimited records, tables and partitions."""

from shoplens.sources.index_export import read_index_day
from shoplens.sources.readers import (
    read_id_features,
    read_daily_text,
    read_delimited,
    read_indexed_messages,
    read_jdbc,
    read_labeled,
    read_part_files,
    read_table,
)
from shoplens.sources.writers import (
    declare_files,
    load_files,
    load_model,
    overwrite_partition,
    plain_number,
    read_partition,
    save_model,
    write_delimited,
    write_parquet,
    write_table,
)

__all__ = [
    "read_daily_text", "read_delimited", "read_index_day", "read_indexed_messages", "read_jdbc",
    "read_labeled", "read_part_files", "read_table", "load_model",
    "overwrite_partition", "plain_number", "read_partition", "save_model", "write_delimited",
    "write_parquet", "write_table", "read_id_features", "load_files", "declare_files",
]
