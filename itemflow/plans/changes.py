"""Jobs over the change feed (``policy_changes``): current state, compaction, point-in-time
snapshots, differences between two instants, validation and image schema discovery."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.operators.schema import member_families, type_summary
from itemflow.runtime import new_run_dir
from itemflow.sinks.versioned import VersionedTable
from itemflow.sources.changes import CHANGE_KEY, OPS, current_items, image_status, in_key_order, latest_change
from itemflow.functions.variants import parse_object
from itemflow.plans.items import _DUCK_FAMILY, _duck_is_object, _duck_text_member
from itemflow.plans.snapshots import refresh_table
from itemflow.sources.tables import create_database, read_table

UTC = dt.timezone.utc
SNAPSHOT_AT = dt.datetime(2026, 2, 15, tzinfo=UTC)
BETWEEN = (dt.datetime(2026, 2, 1, tzinfo=UTC), dt.datetime(2026, 3, 1, tzinfo=UTC))

PURGE_AT = dt.datetime(2026, 4, 1, tzinfo=UTC)

CURRENT_COLUMNS = ["policy_id", "age_of_car", "seq", "new_image", "event_time"]
COMPACT_SCHEMA = T.StructType([
    T.StructField("policy_id", T.StringType()),
    T.StructField("age_of_car", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("new_image", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Reference SQL (DuckDB): the current item per key from the change feed.
POLICY_CHANGE_MERGE_SQL = """
SELECT policy_id, age_of_car, seq, new_image, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_id, age_of_car ORDER BY seq DESC) AS rn
  FROM policy_changes) t
WHERE rn = 1 AND op <> 'REMOVE'
"""

# Reference SQL (DuckDB): the latest change per key, deletes kept as tombstones.
CHANGE_LOG_COMPACT_SQL = """
SELECT policy_id, age_of_car, seq, op, new_image, event_time, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_id, age_of_car ORDER BY seq DESC) AS rn
  FROM policy_changes) t
WHERE rn = 1
"""

# Reference SQL (DuckDB): the store as of 2026-02-15 00:00:00 UTC.
POLICY_SNAPSHOT_AS_OF_SQL = """
SELECT policy_id, age_of_car, seq, new_image, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_id, age_of_car ORDER BY seq DESC) AS rn
  FROM policy_changes WHERE event_time <= TIMESTAMPTZ '2026-02-15 00:00:00+00') t
WHERE rn = 1 AND op <> 'REMOVE'
"""

# Reference SQL (DuckDB): keys whose deciding change differs between 2026-02-01 and 2026-03-01.
POLICY_CHANGES_BETWEEN_SQL = """
WITH s1 AS (
  SELECT policy_id, age_of_car, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_id, age_of_car ORDER BY seq DESC) AS rn
    FROM policy_changes WHERE event_time <= TIMESTAMPTZ '2026-02-01 00:00:00+00') t
  WHERE rn = 1 AND op <> 'REMOVE'),
s2 AS (
  SELECT policy_id, age_of_car, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_id, age_of_car ORDER BY seq DESC) AS rn
    FROM policy_changes WHERE event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00') t
  WHERE rn = 1 AND op <> 'REMOVE')
SELECT coalesce(s1.policy_id, s2.policy_id) AS policy_id, coalesce(s1.age_of_car, s2.age_of_car) AS age_of_car,
       CASE WHEN s1.seq IS NULL THEN 'inserted' WHEN s2.seq IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       s1.seq AS seq_before, s2.seq AS seq_after
FROM s1 FULL OUTER JOIN s2 ON s1.policy_id = s2.policy_id AND s1.age_of_car = s2.age_of_car
WHERE s1.seq IS DISTINCT FROM s2.seq
"""



# Reference SQL (DuckDB): field families of the images of distinct changes.
CHANGE_SCHEMA_CRAWL_SQL = f"""
WITH per_seq AS (SELECT seq, any_value(new_image) AS img FROM policy_changes GROUP BY seq),
objs AS (SELECT seq, img FROM per_seq WHERE img IS NOT NULL AND {_duck_is_object("img")}),
members AS (SELECT seq, e.key AS field, {_DUCK_FAMILY} AS type FROM objs, json_each(objs.img) AS e)
SELECT field, type, count(*) AS n_rows FROM members WHERE type IS NOT NULL GROUP BY field, type
"""

# Reference SQL (DuckDB): one row per distinct seq with its status and copies.
CHANGE_FEED_VALIDATE_SQL = f"""
WITH per_seq AS (SELECT seq, any_value(policy_id) AS policy_id, any_value(age_of_car) AS age_of_car,
                        any_value(op) AS op, any_value(new_image) AS img, count(*) AS n_copies
                 FROM policy_changes GROUP BY seq),
chk AS (SELECT *, CASE WHEN img IS NOT NULL AND {_duck_is_object("img")} THEN
                    {_duck_text_member("img", "policy_id")} IS NOT DISTINCT FROM policy_id
                    AND {_duck_text_member("img", "age_of_car")} IS NOT DISTINCT FROM age_of_car
                    AND {_duck_text_member("img", "policy_id")} IS NOT NULL
                    AND {_duck_text_member("img", "age_of_car")} IS NOT NULL
                  ELSE false END AS image_ok
        FROM per_seq)
SELECT seq, policy_id, age_of_car, op,
       CASE WHEN op IS NULL OR op NOT IN ('INSERT', 'MODIFY', 'REMOVE') THEN 'unknown_op'
            WHEN op IN ('INSERT', 'MODIFY') AND NOT image_ok THEN 'bad_image'
            WHEN op = 'REMOVE' AND img IS NOT NULL THEN 'image_on_remove'
            ELSE 'valid' END AS status,
       n_copies
FROM chk
"""


# Reference SQL (DuckDB): changes that do not fit their key's previous change.
CHANGE_FEED_GAPS_SQL = """
WITH once AS (SELECT DISTINCT seq, policy_id, age_of_car, op FROM policy_changes
              WHERE op IN ('INSERT', 'MODIFY', 'REMOVE')),
paired AS (SELECT *, lag(seq) OVER w AS previous_seq, lag(op) OVER w AS previous_op FROM once
           WINDOW w AS (PARTITION BY policy_id, age_of_car ORDER BY seq))
SELECT * FROM (
  SELECT seq, policy_id, age_of_car, op, previous_seq,
         CASE WHEN previous_op IS NULL AND op <> 'INSERT' THEN 'starts_midway'
              WHEN op = 'INSERT' AND previous_op IN ('INSERT', 'MODIFY') THEN 'insert_on_existing'
              WHEN op <> 'INSERT' AND previous_op = 'REMOVE' THEN 'change_on_removed' END AS problem
  FROM paired) WHERE problem IS NOT NULL
"""

# Reference SQL (DuckDB): the feed after erasing keys removed by 2026-03-02.
CHANGE_FEED_PURGE_SQL = """
WITH once AS (SELECT DISTINCT ON (seq) * FROM policy_changes),
last AS (SELECT *, max(seq) OVER (PARTITION BY policy_id, age_of_car) AS last_seq FROM once),
due AS (SELECT policy_id, age_of_car FROM last
        WHERE seq = last_seq AND op = 'REMOVE' AND event_time <= TIMESTAMPTZ '2026-03-02 00:00:00+00'),
marked AS (SELECT last.*, due.policy_id IS NOT NULL AS due FROM last LEFT JOIN due USING (policy_id, age_of_car))
SELECT seq, policy_id, age_of_car, op, CASE WHEN NOT due THEN new_image END AS new_image, event_time, loaded_at
FROM marked WHERE NOT due OR seq = last_seq
"""

# Reference SQL (DuckDB): every version of every item with the time span in which it held.
POLICY_HISTORY_SQL = """
WITH once AS (SELECT DISTINCT seq, policy_id, age_of_car, op, new_image, event_time FROM policy_changes),
spans AS (SELECT *, lead(event_time) OVER w AS valid_to,
                 count(*) FILTER (WHERE op IS DISTINCT FROM 'REMOVE') OVER w AS version FROM once
          WINDOW w AS (PARTITION BY policy_id, age_of_car ORDER BY seq))
SELECT policy_id, age_of_car, version, seq, new_image, event_time AS valid_from, valid_to
FROM spans WHERE op IS DISTINCT FROM 'REMOVE'
"""


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "policy_changes")


def merge_changes(spark: SparkSession, changes: DataFrame, table: VersionedTable) -> DataFrame:
    """Apply changes to a compacted table (latest change per key, REMOVEs kept as tombstones).

    The merge is a max-by-seq per key over the table and the new changes, so re-applying the
    same changes, or a late change with a lower seq, leaves the table as it was.
    """
    merged = latest_change(table.read().unionByName(changes.select(*COMPACT_SCHEMA.fieldNames())))
    return table.read(table.commit(merged))


def policy_change_merge(spark: SparkSession, tables_dir: str, *, table_dir: str | None = None) -> DataFrame:
    """Apply the change feed as upserts and deletes; the current item for every key.

    The compacted state (with tombstones) is written as a versioned table keyed by
    (policy_id, age_of_car); the current items are its rows that are not REMOVEs.
    """
    table = VersionedTable(spark, table_dir or new_run_dir(spark, "policy_state"), COMPACT_SCHEMA)
    state = merge_changes(spark, _changes(spark, tables_dir), table)
    return current_items(state).select(*CURRENT_COLUMNS)


def change_log_compact(spark: SparkSession, tables_dir: str, *, table_dir: str | None = None) -> DataFrame:
    """Compact the change feed to the latest change per key, deletes kept as tombstones."""
    table = VersionedTable(spark, table_dir or new_run_dir(spark, "change_log"), COMPACT_SCHEMA)
    return merge_changes(spark, _changes(spark, tables_dir), table)


def snapshot_as_of(changes: DataFrame, at: dt.datetime) -> DataFrame:
    """The store at instant ``at``: only changes with event_time at or before it count."""
    counted = changes.filter(F.col("event_time") <= F.lit(at))
    latest = latest_change(counted, columns=("seq", "op", "new_image", "event_time"))
    return current_items(latest).select(*CURRENT_COLUMNS)


def policy_snapshot_as_of(spark: SparkSession, tables_dir: str, *, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Rebuild the store's items as they stood at ``at`` (default 2026-02-15 00:00 UTC)."""
    return snapshot_as_of(_changes(spark, tables_dir), at)


def changes_between(changes: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Keys whose deciding change differs between the states at ``t1`` and ``t2``.

    Both states come from one pass: per key, the latest change at or before each instant.
    """
    if t1 >= t2:
        raise ValueError("t1 must be before t2")
    counted = changes.filter(F.col("event_time") <= F.lit(t2))
    at1 = F.col("event_time") <= F.lit(t1)
    state = counted.groupBy(*CHANGE_KEY).agg(
        F.max_by(F.when(at1, F.struct("seq", "op")), F.when(at1, F.col("seq"))).alias("s1"),
        F.max_by(F.struct("seq", "op"), F.col("seq")).alias("s2"))
    before = F.when(F.col("s1.op") != "REMOVE", F.col("s1.seq"))
    after = F.when(F.col("s2.op") != "REMOVE", F.col("s2.seq"))
    rows = state.select(*CHANGE_KEY, before.alias("seq_before"), after.alias("seq_after"))
    change = (F.when(F.col("seq_before").isNull(), F.lit("inserted"))
              .when(F.col("seq_after").isNull(), F.lit("deleted"))
              .otherwise(F.lit("updated")))
    return (rows.filter(~F.col("seq_before").eqNullSafe(F.col("seq_after")))
            .select(*CHANGE_KEY, change.alias("change"), "seq_before", "seq_after"))


def policy_changes_between(spark: SparkSession, tables_dir: str, *, t1: dt.datetime = BETWEEN[0],
                           t2: dt.datetime = BETWEEN[1]) -> DataFrame:
    """Keys whose item changed between two instants, as inserted, updated or deleted."""
    return changes_between(_changes(spark, tables_dir), t1, t2)


def validate_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct seq with its image, status and the number of copies received."""
    per_seq = changes.groupBy("seq").agg(
        F.first("policy_id").alias("policy_id"), F.first("age_of_car").alias("age_of_car"),
        F.first("op").alias("op"), F.first("new_image").alias("new_image"),
        F.count(F.lit(1)).alias("n_copies"))
    status = image_status(F.col("op"), F.col("new_image"), F.col("policy_id"), F.col("age_of_car"))
    return per_seq.select("seq", "policy_id", "age_of_car", "op", "new_image", status.alias("status"), "n_copies")


def change_feed_validate(spark: SparkSession, tables_dir: str, *, quarantine_dir: str | None = None) -> DataFrame:
    """Check every change record; records that cannot be applied go, image included, to a quarantine folder."""
    checked = validate_changes(_changes(spark, tables_dir))
    out = quarantine_dir or new_run_dir(spark, "change_quarantine")
    checked.write.partitionBy("status").parquet(out)
    written = spark.read.parquet(out)
    return written.select("seq", "policy_id", "age_of_car", "op", "status", "n_copies")


def change_schema_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(field, type, n_rows) over the images of distinct changes that are one JSON object."""
    images = (_changes(spark, tables_dir).dropDuplicates(["seq"])
              .select(parse_object(F.col("new_image")).alias("item"))
              .filter(F.col("item").isNotNull()))
    return type_summary(member_families(images))


def feed_lag(changes: DataFrame, late_after_seconds: float = 3600.0, accuracy: int = 10_000) -> DataFrame:
    """Per landing day (UTC): changes landed (copies once), late arrivals and the lag distribution.

    Lag is ``loaded_at - event_time`` in seconds.  Percentiles are approximate (rank error about
    1 / ``accuracy``) so the aggregate stays a small fixed-size sketch per day.
    """
    once = changes.select("seq", "event_time", "loaded_at").dropDuplicates(["seq"])
    lag = (F.unix_micros("loaded_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    per_day = once.select(day.alias("landing_date"), lag.alias("lag")).groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(F.col("lag") > F.lit(late_after_seconds), 1)).alias("n_late"),
        F.percentile_approx("lag", [0.5, 0.95], accuracy).alias("q"),
        F.max("lag").alias("lag_max_s"))
    return per_day.select("landing_date", "n_changes", "n_late", F.col("q")[0].alias("lag_p50_s"),
                          F.col("q")[1].alias("lag_p95_s"), "lag_max_s")


def change_feed_lag(spark: SparkSession, tables_dir: str, *, late_after_seconds: float = 3600.0) -> DataFrame:
    """How late the change feed lands: per UTC landing day, changes, late ones and lag percentiles."""
    return feed_lag(_changes(spark, tables_dir), late_after_seconds)


def change_problem(op: Column, previous_op: Column) -> Column:
    """Why a change cannot follow its key's previous one (null if there is none); NULL if it can."""
    return (F.when(previous_op.isNull() & (op != "INSERT"), "starts_midway")
            .when((op == "INSERT") & previous_op.isin("INSERT", "MODIFY"), "insert_on_existing")
            .when((op != "INSERT") & (previous_op == "REMOVE"), "change_on_removed"))


def feed_gaps(changes: DataFrame) -> DataFrame:
    """Changes that cannot follow their key's previous change."""
    known = changes.where(F.col("op").isin(*OPS)).select("seq", *CHANGE_KEY, "op")
    problem = change_problem(F.col("op"), F.col("previous.op"))
    return (in_key_order(known, "op").select("seq", *CHANGE_KEY, "op", F.col("previous.seq").alias("previous_seq"), problem.alias("problem"))
            .where("problem is not null"))


def change_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that cannot follow their key's previous change, a sign that the feed has lost records."""
    return feed_gaps(_changes(spark, tables_dir))


def purge_removed(changes: DataFrame, now: dt.datetime, keep_days: float) -> DataFrame:
    """The feed without the contents of keys that were removed at least ``keep_days`` before ``now``.

    Of such a key only its last change stays, a REMOVE without an image; every other key keeps all its changes.
    Copies of a change count once.
    """
    last = latest_change(changes, columns=("seq", "op", "event_time"))
    due = (last.where((F.col("op") == "REMOVE") & (F.col("event_time") <= F.lit(now - dt.timedelta(days=keep_days))))
           .select(*(F.col(c).alias(f"_{c}") for c in [*CHANGE_KEY, "seq"])))
    same_key = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CHANGE_KEY))
    joined = changes.dropDuplicates(["seq"]).join(due, same_key, "left").where("_seq is null or seq = _seq")
    return joined.withColumn("new_image", F.when(F.col("_seq").isNull(), F.col("new_image"))).select(*changes.columns)


def change_feed_purge(spark: SparkSession, tables_dir: str, *, now: dt.datetime = PURGE_AT, keep_days: float = 30,
                      database: str | None = None, table: str = "retained_changes") -> DataFrame:
    """Erase the contents of long-removed policies from the retained feed, the catalog table that readers use.

    The purged feed is written in full to a new folder before the table is pointed there, so a failed run leaves the old
    one readable.  The folder it had before is no longer part of the feed and can be deleted by its owner.
    """
    database = database or create_database(spark, "feed")
    name = f"`{database}`.`{table}`"
    landed = _changes(spark, tables_dir)
    if spark.catalog.tableExists(name):
        landed = spark.table(name).unionByName(landed)
    refresh_table(spark, purge_removed(landed, now, keep_days), database, table, new_run_dir(spark, "purged"))
    return spark.table(name)


def policy_history(spark: SparkSession, tables_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Write every version of every policy item, with the time span in which it held, to ``output_dir``."""
    changes = _changes(spark, tables_dir).select("seq", *CHANGE_KEY, "op", "new_image", "event_time")
    versions = in_key_order(changes, "event_time").where(~F.col("op").eqNullSafe(F.lit("REMOVE"))).select(
        *CHANGE_KEY, "version", "seq", "new_image", F.col("event_time").alias("valid_from"), F.col("following.event_time").alias("valid_to"))
    out = output_dir or new_run_dir(spark, "policy_history")
    versions.write.parquet(out)
    return spark.read.schema(versions.schema).parquet(out)
