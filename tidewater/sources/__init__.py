"""Readers and writers: Parquet tables with declared schemas, text files and JSON."""

from tidewater.sources.tables import SCHEMAS, load_table, register_tables
from tidewater.sources.files import (
    export_corpus,
    read_articles_json,
    read_csv,
    read_delimited,
    read_lines,
    write_articles_json,
    write_counts,
)

__all__ = [
    "SCHEMAS",
    "load_table",
    "register_tables",
    "export_corpus",
    "read_articles_json",
    "read_csv",
    "read_delimited",
    "read_lines",
    "write_articles_json",
    "write_counts",
]
