"""Readers: tables in a folder, catalog registrations, exported item lines, the change feed."""

from itemflow.sources.tables import bind_tables, catalog_name, read_table, table_path

__all__ = ["bind_tables", "catalog_name", "read_table", "table_path"]
