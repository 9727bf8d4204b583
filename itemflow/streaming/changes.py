"""Streaming validation of change records and a continuously merged current-item table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.plans.changes import COMPACT_SCHEMA, CURRENT_COLUMNS
from itemflow.runtime import new_run_dir
from itemflow.sinks.merge_on_read import MergeOnReadTable
from itemflow.sources.changes import current_items, image_status, latest_change
from itemflow.sources.tables import read_table
from itemflow.streaming.common import landing_stream, run_until_caught_up

VALIDATED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("policy_id", T.StringType()),
    T.StructField("age_of_car", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("new_image", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_copies", T.LongType()),
])


def _arrived(batch: DataFrame) -> DataFrame:
    """Each landed record with its status (fixed by its content) and one copy."""
    status = image_status(F.col("op"), F.col("new_image"), F.col("policy_id"), F.col("age_of_car"))
    return batch.select("seq", "policy_id", "age_of_car", "op", "new_image", status.alias("status"),
                        F.lit(1).cast("bigint").alias("n_copies"))


def _per_seq(rows: DataFrame) -> DataFrame:
    """Reduce records to one row per seq, adding up copies (associative, so deltas re-reduce)."""
    return rows.groupBy("seq").agg(
        F.first("policy_id").alias("policy_id"), F.first("age_of_car").alias("age_of_car"),
        F.first("op").alias("op"), F.first("new_image").alias("new_image"), F.first("status").alias("status"),
        F.sum("n_copies").alias("n_copies"))


def validated_table(spark: SparkSession, root: str, compact_every: int = 20) -> MergeOnReadTable:
    return MergeOnReadTable(spark, root, VALIDATED_SCHEMA, _per_seq, compact_every=compact_every)


def validate_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str, *,
                    pattern: str = "policy_changes*.parquet", max_files_per_trigger: int | None = None,
                    schema: T.StructType | None = None, compact_every: int = 20) -> MergeOnReadTable:
    """Run the validation stream until caught up; returns the per-seq table.

    Each batch writes its records, with their status, as one delta (valid and quarantined
    records by ``status``); copies landing in later batches add to ``n_copies`` when read.
    """
    schema = schema or spark.read.parquet(f"{source_dir}/{pattern}").schema
    table = validated_table(spark, output_dir, compact_every=compact_every)
    stream = landing_stream(spark, source_dir, pattern, schema, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(table.foreach_batch(_arrived, owner=checkpoint))
                        .option("checkpointLocation", checkpoint))
    return table


def change_stream_validate(spark: SparkSession, tables_dir: str, *, output_dir: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Validate change records as they land; valid and quarantined records by status."""
    folder = output_dir or new_run_dir(spark, "change_stream_validate")
    schema = read_table(spark, tables_dir, "policy_changes").schema
    table = validate_stream(spark, tables_dir, folder, checkpoint or f"{folder}/_checkpoint",
                            schema=schema)
    return table.read().select("seq", "policy_id", "age_of_car", "op", "status", "n_copies")


def change_state_table(spark: SparkSession, root: str, compact_every: int = 20) -> MergeOnReadTable:
    """Latest change per key with REMOVEs kept as tombstones, so a late change with a lower seq
    cannot bring a removed key back; changes are ordered by seq, never by arrival."""
    return MergeOnReadTable(spark, root, COMPACT_SCHEMA, latest_change, compact_every=compact_every)


def merge_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, *,
                 pattern: str = "policy_changes*.parquet", max_files_per_trigger: int | None = None,
                 schema: T.StructType | None = None, compact_every: int = 20) -> MergeOnReadTable:
    """Run the change-merge stream until caught up; returns the compacted state table.

    Each batch appends its latest change per key (upserts and tombstones); the table reduces
    base and deltas by seq when read and is compacted every few batches.
    """
    schema = schema or spark.read.parquet(f"{source_dir}/{pattern}").schema
    table = change_state_table(spark, state_dir, compact_every=compact_every)
    stream = landing_stream(spark, source_dir, pattern, schema, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(table.foreach_batch(owner=checkpoint))
                        .option("checkpointLocation", checkpoint))
    return table


def policy_change_stream_merge(spark: SparkSession, tables_dir: str, *, state_dir: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Keep the current-item table up to date from the change feed read as a stream."""
    folder = state_dir or new_run_dir(spark, "policy_change_stream_merge")
    schema = read_table(spark, tables_dir, "policy_changes").schema
    table = merge_stream(spark, tables_dir, folder, checkpoint or f"{folder}/_checkpoint",
                         schema=schema)
    return current_items(table.read()).select(*CURRENT_COLUMNS)
