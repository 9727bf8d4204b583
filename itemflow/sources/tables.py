"""Tables stored as Parquet in a folder, and their binding into the session catalog.

A job names its inputs as ``database.table`` (as a catalog-driven job does); ``bind_tables``
registers Parquet files of a folder as external tables of a fresh database so such a job can
run over any folder.  Reading goes through ``spark.read.parquet``/``spark.table`` so Catalyst
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from itemflow.runtime import new_run_dir, run_token


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def catalog_name(prefix: str, source: str) -> str:
    """Catalog table name for a source: prefix plus source name, lower-cased, '-' as '_'.

    Only letters, digits and '_' survive, since the session catalog refuses other characters.
    """
    name = f"{prefix}{source}".lower().replace("-", "_")
    if not re.fullmatch(r"[a-z0-9_]+", name):
        raise ValueError(f"not a usable catalog name: {name!r}")
    return name


def create_database(spark: SparkSession, label: str = "db") -> str:
    """Create a database of its own, located under the work root; return its name."""
    db = catalog_name(f"itemflow_{label}_", run_token())
    location = new_run_dir(spark, f"catalog-{db}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    return db


def bind_tables(spark: SparkSession, tables_dir: str, names: list[str], database: str | None = None) -> str:
    """Register ``<tables_dir>/<name>.parquet`` as external tables ``database.name``."""
    db = database or create_database(spark, "src")
    seen: dict[str, str] = {}
    for name in names:
        table = catalog_name("", name)
        if table in seen:
            raise ValueError(f"sources {seen[table]!r} and {name!r} share catalog name {table!r}")
        seen[table] = name
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{db}`.`{table}` USING parquet "
            f"LOCATION '{table_path(tables_dir, name)}'")
    return db
