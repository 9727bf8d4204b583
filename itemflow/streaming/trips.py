"""Continuous trip load into the registered target, exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from itemflow.operators.conform import conform
from itemflow.plans.trips import create_target, target_schema
from itemflow.runtime import new_run_dir
from itemflow.sources.catalog import table_detail
from itemflow.sources.tables import read_table
from itemflow.streaming.common import landing_stream, run_until_caught_up


def load_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint: str, target: T.StructType, *,
                pattern: str = "taxi_trips*.parquet", max_files_per_trigger: int | None = None,
                schema: T.StructType | None = None) -> DataFrame:
    """Conform landing trip files to ``target`` and append them with the file sink.

    The file sink commits each batch in its own log, so a replayed batch never appears twice;
    reading the folder with ``spark.read`` sees committed batches only.
    """
    schema = schema or spark.read.parquet(f"{source_dir}/{pattern}").schema
    trips = landing_stream(spark, source_dir, pattern, schema, max_files_per_trigger)
    run_until_caught_up(conform(trips, target).writeStream.format("parquet")
                        .option("path", target_dir).option("checkpointLocation", checkpoint))
    return spark.read.schema(target).parquet(target_dir)


def trip_stream_load(spark: SparkSession, tables_dir: str, *, target_dir: str | None = None,
                     checkpoint: str | None = None, database: str | None = None) -> DataFrame:
    """Load trips into the registered trip target continuously as they land.

    The target is registered as an external catalog table over the sink's folder; Spark reads
    such a folder through the sink's commit log, so the table shows committed batches only.
    """
    schema = read_table(spark, tables_dir, "taxi_trips").schema
    target = target_schema(spark, tables_dir)
    table = create_target(spark, target, database=database, location=target_dir or new_run_dir(spark, "trip_stream_load"))
    folder = table_detail(spark, table, "Location")
    if target_dir and not folder.rstrip("/").endswith(target_dir.rstrip("/").split(":")[-1]):
        raise ValueError(f"{table} lies in {folder}, not in {target_dir}")
    load_stream(spark, tables_dir, folder, checkpoint or f"{folder}/_checkpoint", target, schema=schema)
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table)
