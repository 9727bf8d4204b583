"""Streams read a landing folder that fills up between runs; each run resumes from its
checkpoint.  After the last run the outputs must equal the batch jobs over the whole table."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from itemflow.plans import changes as C
from itemflow.plans import trips as T
from itemflow.streaming import changes as SC
from itemflow.streaming import trips as ST
from tests.conftest import rows_of


def land(spark, df, folder, name, parts, order_col):
    """Split a table into landing files in order of ``order_col``; the last file repeats some
    rows of the first, as an at-least-once delivery would."""
    staged = os.path.join(folder, "_staged_" + name)
    ordered = df.withColumn("_b", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window
                                                     .orderBy(order_col)))
    ordered.write.partitionBy("_b").parquet(staged)
    files = []
    for b in range(1, parts + 1):
        src = glob.glob(os.path.join(staged, f"_b={b}", "*.parquet"))
        files.append(src[0] if src else None)
    dup = os.path.join(staged, "dup")
    spark.read.parquet(os.path.join(staged, "_b=1")).limit(50).coalesce(1).write.parquet(dup)
    files.append(glob.glob(os.path.join(dup, "*.parquet"))[0])
    return [f for f in files if f]


def feed(files, landing, name, upto):
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(landing, f"{name}-{i:03d}.parquet")
        if not os.path.exists(target):
            shutil.copy(f, target)


def test_change_streams_equal_batch(spark, each_tables, scratch):
    tables = each_tables
    changes = spark.read.parquet(os.path.join(tables, "policy_changes.parquet"))
    files = land(spark, changes, scratch, "policy_changes", 4, "loaded_at")
    landing = os.path.join(scratch, "landing")
    cp_merge, cp_valid = os.path.join(scratch, "cp_merge"), os.path.join(scratch, "cp_valid")
    for upto in (2, 4, len(files)):
        feed(files, landing, "policy_changes", upto)
        state = SC.merge_stream(spark, landing, os.path.join(scratch, "state"), cp_merge,
                                max_files_per_trigger=1, schema=changes.schema, compact_every=2)
        valid = SC.validate_stream(spark, landing, os.path.join(scratch, "valid"), cp_valid,
                                   max_files_per_trigger=1, schema=changes.schema, compact_every=3)
    assert state.base() is not None
    current = rows_of(C.current_items(state.read()).select(*C.CURRENT_COLUMNS))
    assert current == rows_of(C.policy_change_merge(spark, tables, table_dir=os.path.join(scratch, "batch")))
    got = {r["seq"]: r["n_copies"] for r in valid.read().collect()}
    want = {r["seq"]: r["n_copies"] for r in C.validate_changes(changes.unionByName(
        spark.read.parquet(files[-1]))).collect()}
    assert got == want


def test_trip_stream_load_exactly_once(spark, tables, scratch):
    trips = spark.read.parquet(os.path.join(tables, "taxi_trips.parquet"))
    files = land(spark, trips, scratch, "taxi_trips", 3, "tripid")[:-1]
    landing = os.path.join(scratch, "landing")
    target = T.target_schema(spark, tables)
    for upto in (1, 3, 3):
        feed(files, landing, "taxi_trips", upto)
        loaded = ST.load_stream(spark, landing, os.path.join(scratch, "target"), os.path.join(scratch, "cp"),
                                target, max_files_per_trigger=1, schema=trips.schema)
    assert rows_of(loaded) == rows_of(T.trip_load(spark, tables))


def test_registered_stream_target_reads_committed_batches_only(spark, tables, scratch):
    from itemflow.sources.tables import create_database
    target = os.path.join(scratch, "target")
    db = create_database(spark, "stream_target")
    ST.trip_stream_load(spark, tables, target_dir=target, checkpoint=os.path.join(scratch, "cp"), database=db)
    # A stray file in the folder (as a failed batch could leave) is not part of the table.
    shutil.copy(glob.glob(os.path.join(target, "*.parquet"))[0], os.path.join(target, "part-stray.parquet"))
    spark.catalog.refreshTable(f"{db}.trip_target")
    assert rows_of(spark.table(f"{db}.trip_target")) == rows_of(T.trip_load(spark, tables))


def test_change_merge_stream_survives_a_failure_inside_a_batch(spark, tables, scratch, monkeypatch):
    import pytest

    from itemflow.sinks.merge_on_read import MergeOnReadTable

    changes = spark.read.parquet(os.path.join(tables, "policy_changes.parquet"))
    files = land(spark, changes, scratch, "policy_changes", 3, "loaded_at")
    landing = os.path.join(scratch, "landing")
    feed(files, landing, "policy_changes", len(files))
    original = MergeOnReadTable.foreach_batch
    calls = {"n": 0}

    def failing_after_write(self, prepare=None):
        write = original(self, prepare)

        def wrapped(batch, batch_id):
            write(batch, batch_id)
            calls["n"] += 1
            if calls["n"] == 2:
                raise RuntimeError("injected failure after the delta was written")

        return wrapped

    monkeypatch.setattr(MergeOnReadTable, "foreach_batch", failing_after_write)
    state_dir, cp = os.path.join(scratch, "state"), os.path.join(scratch, "cp")
    with pytest.raises(Exception):
        SC.merge_stream(spark, landing, state_dir, cp, max_files_per_trigger=1, schema=changes.schema)
    monkeypatch.setattr(MergeOnReadTable, "foreach_batch", original)
    state = SC.merge_stream(spark, landing, state_dir, cp, max_files_per_trigger=1, schema=changes.schema)
    current = rows_of(C.current_items(state.read()).select(*C.CURRENT_COLUMNS))
    assert current == rows_of(C.policy_change_merge(spark, tables, table_dir=os.path.join(scratch, "batch")))
