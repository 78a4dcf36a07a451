"""Readers and writers: Parquet tables, raw text lines, CSV, document collections, models."""

from harrow.sources.csv import NA_TOKENS, read_csv, read_written_csv, write_csv
from harrow.sources.documents import read_collection, replace_collection, to_documents
from harrow.sources.scratch import checkpoint_root, saved, scratch_path
from harrow.sources.tables import read_table, with_stored_row_number

__all__ = [
    "NA_TOKENS",
    "checkpoint_root",
    "read_collection",
    "read_csv",
    "read_table",
    "read_written_csv",
    "replace_collection",
    "saved",
    "scratch_path",
    "to_documents",
    "with_stored_row_number",
    "write_csv",
]
