"""Writers: CSV and JSON Lines exports, catalog tables, and a versioned table for merges."""

from itemflow.sinks.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, read_csv, read_json, read_one_csv, write_csv, write_json

__all__ = ["CSV_READ_OPTIONS", "CSV_WRITE_OPTIONS", "read_csv", "read_json", "read_one_csv", "write_csv", "write_json"]
