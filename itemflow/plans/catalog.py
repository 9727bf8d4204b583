"""Keeping the catalog in step with its live sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.operators.schema import discovered_schema, member_families
from itemflow.plans.items import POLICY_ITEM_MEMBERS, register_items
from itemflow.plans.snapshots import point_table
from itemflow.runtime import new_run_dir
from itemflow.sources.catalog import FieldRegistry
from itemflow.sources.items import LINE_ID, counted_objects
from itemflow.sources.tables import create_database, read_table, table_path

#: Live sources by the catalog table that each one feeds.
LIVE_SOURCES = {"demo_policy_source": "policy_items", "demo_taxi_trips": "taxi_trips"}


def catalog_refresh(spark: SparkSession, tables_dir: str, *, live: dict[str, str] | None = None, prefix: str = "demo_",
                    database: str | None = None, registry_dir: str | None = None) -> DataFrame:
    """Crawl every live source, register it, and deprecate tables whose source is gone.

    Returns the catalog after the run, one row per field.  A source of item lines is registered as a typed
    copy of its items, any other table where it lies, so that later jobs read ``database.<table>`` by name.
    Registered tables that start with ``prefix`` and have no live source stay, marked as deprecated.
    """
    live = LIVE_SOURCES if live is None else live
    database = database or create_database(spark, "live")
    schemas, of_items = {}, []
    for table, source in live.items():
        rows = read_table(spark, tables_dir, source)
        if {*LINE_ID, "item"} <= set(rows.columns):
            schemas[table], _ = discovered_schema(member_families(counted_objects(rows)), first=POLICY_ITEM_MEMBERS)
            register_items(spark, rows, schemas[table], database, table)
            of_items.append(table)
        else:
            schemas[table] = rows.schema
            point_table(spark, database, table, table_path(tables_dir, source))

    registry = FieldRegistry(spark, registry_dir or new_run_dir(spark, "catalog"))
    if registry.table.current_version() is None:
        registry.seed(read_table(spark, tables_dir, "catalog_fields"))
    names = registry.fields().where(F.col("table_name").startswith(prefix)).select("table_name").distinct()
    registry.update(replace={t: s for t, s in schemas.items() if s.fields}, deprecate=[r[0] for r in names.collect() if r[0] not in live])
    kind = F.when(F.col("table_name").isin(of_items), F.regexp_extract("data_type", "^[^<]*", 0)).otherwise(F.col("data_type"))
    return registry.fields().select("table_name", "field", kind.alias("data_type"), "status")
