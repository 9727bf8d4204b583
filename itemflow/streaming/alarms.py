"""Alarms for changes whose predecessor has not arrived after a wait.

Each batch of landed changes is added to the feed's table.  Changes whose wait is over are then judged by what had
landed by that moment, so batches and restarts don't matter.  How far changes have been judged is stored with the
alarms of each batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.plans.changes import change_problem, feed_gaps
from itemflow.runtime import new_run_dir, written
from itemflow.sinks.merge_on_read import MergeOnReadTable
from itemflow.sources.changes import CHANGE_KEY, OPS, in_key_order
from itemflow.sources.tables import read_table
from itemflow.streaming.common import landing_stream, run_until_caught_up

FEED_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), *(T.StructField(c, T.StringType()) for c in [*CHANGE_KEY, "op"]),
                            T.StructField("loaded_at", T.TimestampType())])
#: A row without a seq tells that all changes raised before ``raised_at`` have been judged.
ALARM_SCHEMA = T.StructType([*FEED_SCHEMA.fields[:4], T.StructField("previous_seq", T.LongType()), T.StructField("problem", T.StringType()),
                             T.StructField("raised_at", T.TimestampType())])


def _raised_at(wait_hours: float) -> Column:
    return F.timestamp_micros(F.unix_micros("loaded_at") + int(wait_hours * 3_600_000_000))


def judge(landed: DataFrame, due: Column, wait_hours: float) -> DataFrame:
    """Changes where ``due`` (a condition on ``raised_at``) holds and that don't fit what had landed of their key by then.

    The previous change of a key has nearly always landed in time.  Where it has not, the one before it counts,
    and so on: one more join for each late change in a row.
    """
    counted = landed.where(F.col("op").isin(*OPS)).withColumn("raised_at", _raised_at(wait_hours))
    keys = counted.where(due).select(*CHANGE_KEY).distinct()
    steps = written(in_key_order(counted.join(keys, CHANGE_KEY, "left_semi"), "op", "loaded_at")
                    .select("seq", *CHANGE_KEY, "op", "raised_at", "previous"), "steps")
    earlier = steps.select(F.col("seq").alias("_seq"), F.col("previous").alias("_before"))
    late = F.coalesce(F.col("previous.loaded_at") > F.col("raised_at"), F.lit(False))
    left, settled = steps.where(due), []
    while True:
        settled.append(left.where(~late))
        left = left.where(late)
        if left.isEmpty():
            break
        left = written(left.join(earlier, F.col("previous.seq") == F.col("_seq")).withColumn("previous", F.col("_before")).drop("_seq", "_before"), "late")
    return (reduce(DataFrame.union, settled).withColumns({"previous_seq": F.col("previous.seq"), "problem": change_problem(F.col("op"), F.col("previous.op"))})
            .where("problem is not null").select(*ALARM_SCHEMA.fieldNames()))


class GapAlarms:
    """The landed changes and the alarms raised so far, under one folder."""

    def __init__(self, spark: SparkSession, root: str, wait_hours: float = 24):
        self.wait_hours = wait_hours
        self.feed = MergeOnReadTable(spark, f"{root}/feed", FEED_SCHEMA, lambda rows: rows.dropDuplicates(["seq"]))
        self.alarms = MergeOnReadTable(spark, f"{root}/alarms", ALARM_SCHEMA, lambda rows: rows.dropDuplicates(["seq", "raised_at"]))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add landed changes and raise the alarms whose wait ended before the latest landing.

        Those that end at that very moment wait for the next batch, which may still hold changes landed then.
        """
        self.feed.append(batch, batch_id)
        landed = self.feed.read()
        now = landed.agg(F.max("loaded_at").alias("raised_at"))
        since, until = self._judged_until(), now.first()[0]
        if until is None:
            return
        raised = F.col("raised_at")
        new = judge(landed, (raised < until) & (F.lit(True) if since is None else raised >= since), self.wait_hours)
        mark = now.select(*(F.col(f.name) if f.name == "raised_at" else F.lit(None).cast(f.dataType).alias(f.name) for f in ALARM_SCHEMA))
        self.alarms.append(new.union(mark), batch_id)

    def _judged_until(self):
        return self.alarms.read().where("seq is null").agg(F.max("raised_at")).first()[0]

    def read(self) -> DataFrame:
        """All alarms so far; ``resolved`` tells those whose missing change has landed since."""
        landed, until = self.feed.read(), self._judged_until()
        raised = self.alarms.read().where("seq is not null")
        if until is not None:
            raised = raised.union(judge(landed, F.col("raised_at") == until, self.wait_hours))
        still = feed_gaps(landed).select("seq", F.lit(False).alias("resolved"))
        return raised.join(still, "seq", "left").withColumn("resolved", F.coalesce("resolved", F.lit(True)))


def alarm_stream(spark: SparkSession, source_dir: str, root: str, *, checkpoint: str | None = None, wait_hours: float = 24,
                 pattern: str = "policy_changes*.parquet", max_files_per_trigger: int | None = None,
                 schema: T.StructType | None = None) -> GapAlarms:
    """Raise alarms for all changes that have landed in ``source_dir``, and stop; the next call goes on from there."""
    schema = schema or spark.read.parquet(f"{source_dir}/{pattern}").schema
    alarms = GapAlarms(spark, root, wait_hours)
    stream = landing_stream(spark, source_dir, pattern, schema, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(alarms.add).option("checkpointLocation", checkpoint or f"{root}/_checkpoint"))
    return alarms


def change_gap_alarm(spark: SparkSession, tables_dir: str, *, output_dir: str | None = None, wait_hours: float = 24) -> DataFrame:
    """Alarms for changes of the feed whose predecessor had not arrived a day after they landed."""
    schema = read_table(spark, tables_dir, "policy_changes").schema
    alarms = alarm_stream(spark, tables_dir, output_dir or new_run_dir(spark, "change_gap_alarm"), wait_hours=wait_hours, schema=schema)
    return alarms.read().select("seq", *CHANGE_KEY, "op", "previous_seq", "problem", "raised_at", "resolved")
