"""Tables that land as folders, late or in several runs."""
import os
import shutil

import pytest
from pyspark.sql import functions as F

from itemflow.functions.variants import parse_object
from itemflow.plans import orders, policies, trips
from itemflow.streaming import changes as stream_changes
from itemflow.streaming import trips as stream_trips
from tests.conftest import rows_of


def _landed(spark, tables, scratch, name, files=3):
    """A folder holding ``name`` as part files, and the catalog's registrations."""
    spark.read.parquet(f"{tables}/{name}.parquet").repartition(files).write.parquet(f"{scratch}/in/{name}.parquet")
    shutil.copy(f"{tables}/catalog_fields.parquet", f"{scratch}/in/")
    return f"{scratch}/in"


def test_streams_read_folders_late_files_and_go_on_from_their_own_checkpoint(spark, tables, scratch):
    folder = _landed(spark, tables, scratch, "policy_changes")
    parts = f"{folder}/policy_changes.parquet"
    late = sorted(f for f in os.listdir(parts) if f.startswith("part"))[0]
    os.rename(f"{parts}/{late}", f"{scratch}/late.parquet")
    state = f"{scratch}/state"
    stream_changes.policy_change_stream_merge(spark, folder, state_dir=state)
    os.rename(f"{scratch}/late.parquet", f"{parts}/{late}")
    os.utime(f"{parts}/{late}", (1_000_000_000, 1_000_000_000))
    merged = stream_changes.policy_change_stream_merge(spark, folder, state_dir=state)
    whole = stream_changes.policy_change_stream_merge(spark, tables)
    assert merged.count() == whole.count() > 0
    with pytest.raises(ValueError, match="another stream"):
        stream_changes.policy_change_stream_merge(spark, folder, state_dir=state, checkpoint=f"{scratch}/other")


def test_loads_append_to_an_existing_target(spark, tables, scratch):
    folder = _landed(spark, tables, scratch, "taxi_trips")
    n = spark.read.parquet(f"{folder}/taxi_trips.parquet").count()
    assert trips.trip_incremental_load(spark, folder).count() == n
    spark.sql("CREATE DATABASE landing_batch")
    assert [trips.trip_load(spark, folder, database="landing_batch").count() for _ in range(2)] == [n, 2 * n]
    spark.sql("CREATE DATABASE landing_stream")
    assert [stream_trips.trip_stream_load(spark, folder, database="landing_stream").count() for _ in range(2)] == [n, n]


def test_an_object_is_alone_on_its_line(spark):
    # Invented lines: only the first two hold exactly one object.
    lines = ['{"a":1}', ' {"a":{"b":[1]}} ', '{"a":1}{"a":2}', '{"a":1} junk }', '{"a":1}} {}', '{"a":1},{"a":2}',
             '{"a":1}, "x":{"b":1}', '{"a":1}],[{"b":1}', '[1]', '', None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    assert [r.i for r in df.where(parse_object(F.col("line")).isNotNull()).orderBy("i").collect()] == [0, 1]


def test_a_second_export_returns_its_own_rows_and_keeps_the_first(spark, tables, scratch):
    for k, job in enumerate((policies.policy_export, policies.policy_segment_json_export, orders.order_item_export)):
        first, second = (rows_of(job(spark, tables, output_path=f"{scratch}/{k}")) for _ in range(2))
        assert first == second
    assert len([f for f in os.listdir(f"{scratch}/0") if f.endswith(".csv")]) == 2
