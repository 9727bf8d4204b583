"""Wide integers, sources without items, empty texts as folders, and rejected lines."""
import os
import shutil

from pyspark.sql import functions as F

from itemflow.plans import catalog, items, policies
from itemflow.sinks.files import read_json, write_json
from tests.conftest import rows_of

LINE = "export_file string, line_no long, exported_at timestamp, item string"


def _source(spark, tables, folder, lines):
    """A tables folder whose item lines are ``lines``."""
    os.makedirs(folder)
    for name in ("catalog_fields", "taxi_trips"):
        shutil.copy(f"{tables}/{name}.parquet", folder)
    spark.createDataFrame([("f", k, None, x) for k, x in enumerate(lines)], LINE).write.parquet(f"{folder}/policy_items.parquet")
    return folder


def test_integers_of_any_length_are_one_family(spark, tables, scratch):
    # Made-up items.
    lines = ['{"n": 7, "m": 1}', '{"n": 12345678901234567890, "m": "x"}', '{"n": -99999999999999999999, "m": 12345678901234567890}', '{"d": 7.0}', "not an item"]
    folder = _source(spark, tables, f"{scratch}/in", lines)
    assert {tuple(r) for r in items.schema_crawl(spark, folder).collect()} == {("n", "long", 3), ("m", "long", 2), ("m", "string", 1), ("d", "double", 1)}
    scan = items.item_scan(spark, folder, rejects_dir=f"{scratch}/rejects")
    assert dict(scan.dtypes)["n"] == "bigint" and sorted(r.n for r in scan.where("n is not null").collect()) == [7]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [("f", 4, "not an item")]
    structs = items.item_make_struct(spark, folder).orderBy("line_no").select("m.*").collect()
    assert [tuple(r) for r in structs] == [(1, None), (None, "x"), (None, None), (None, None)]


def test_crawled_items_are_read_by_name_and_empty_sources_change_nothing(spark, tables, scratch):
    spark.sql("CREATE DATABASE crawled")
    folder = _source(spark, tables, f"{scratch}/in", ['{"make": 1, "Make": "a"}', '{"make": 2}'])
    items.schema_crawl(spark, folder, database="crawled")
    by_name = spark.table(f"crawled.{items.POLICY_SOURCE}")
    assert sorted(by_name.columns) == ["Make_2", "make"] and sorted(r.make for r in by_name.collect()) == [1, 2]
    empty = _source(spark, tables, f"{scratch}/none", ["no object", ""])
    assert items.schema_crawl(spark, empty, database="crawled").count() == 0
    assert {r.change for r in items.schema_drift_update(spark, empty, database="crawled").collect()} == {"deprecated"}
    assert spark.table(f"crawled.{items.POLICY_SOURCE}").count() == 2
    kept = catalog.catalog_refresh(spark, empty).where(F.col("table_name") == items.POLICY_SOURCE)
    registered = spark.read.parquet(f"{tables}/catalog_fields.parquet").where(F.col("table_name") == items.POLICY_SOURCE)
    assert {r.field for r in kept.collect()} == {r.field for r in registered.collect()}


def test_empty_text_and_null_get_their_own_folders(spark, scratch):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, "a"), (4, "")], "id long, part string")
    write_json(rows, scratch, partition_by=["part"])
    assert len([d for d in os.listdir(scratch) if d.startswith("part=")]) == 3
    assert rows_of(read_json(spark, scratch, rows.schema, partition_by=["part"])) == rows_of(rows)


def test_item_lines_are_parsed_once_for_a_merge(spark, tables):
    lines = spark.read.parquet(f"{tables}/policy_items.parquet")
    plan = items.keyed_items(lines)._jdf.queryExecution().optimizedPlan().toString()
    by_line = [x for x in plan.splitlines() if "Filter" in x]
    assert by_line and not any("parse" in x.lower() for x in by_line)


def test_partitioned_policy_export_keeps_empty_segments(spark, scratch):
    rows = spark.createDataFrame([("ID1", "0.5", 1.0, 1, "M1", 0, ""), ("ID2", "0.5", 1.0, 1, "M1", 0, None)], policies.POLICY_SCHEMA)
    rows.write.parquet(f"{scratch}/car_policies.parquet")
    assert rows_of(policies.policy_segment_json_export(spark, scratch)) == rows_of(rows)
