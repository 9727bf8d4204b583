import csv
import glob
import json
import os

from pyspark.sql import functions as F

from itemflow.operators import ordering
from itemflow.operators.keys import split_by_status, tag_keys
from itemflow.plans import policies as P
from itemflow.sources.tables import bind_tables, catalog_name
from tests.conftest import duck_rows, rows_of

EDGE_AGES = ["0.7", "1", "abc", "NaN", "", None, "5e-2", "0.69", "0.50", "0.5", "0.05", "0", ".6", "-0.1",
             " 0.3", "0,45"]


def edge_policies(spark, folder):
    rows = [(f"ID{i:010d}", age, 1.0 + i, i % 5 + 1, "M1", i % 2, "A") for i, age in enumerate(EDGE_AGES)]
    df = spark.createDataFrame(rows, P.POLICY_SCHEMA)
    df.write.mode("overwrite").parquet(os.path.join(folder, "car_policies.parquet"))


def csv_files(path):
    return sorted(glob.glob(os.path.join(path, "*.csv")))


def test_policy_export_matches_reference_sql(spark, tables, scratch):
    got = P.policy_export(spark, tables, output_path=os.path.join(scratch, "out"))
    assert rows_of(got) == duck_rows(tables, P.POLICY_EXPORT_SQL, ["car_policies"])
    assert got.columns == P.EXPORT_COLUMNS


def test_policy_export_file_order_and_append(spark, scratch):
    edge_policies(spark, scratch)
    db = bind_tables(spark, scratch, ["car_policies"])
    out = os.path.join(scratch, "export")
    P.export_young_cars(spark, db, "car_policies", out)
    files = csv_files(out)
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == P.EXPORT_COLUMNS
    assert [r[4] for r in lines[1:]] == ["5e-2", "0.69", "0.50", "0.5", "0.05", "0", ".6", "-0.1", " 0.3"]
    P.export_young_cars(spark, db, "car_policies", out)
    assert len(csv_files(out)) == 2  # appends: the earlier file stays


def test_numeric_order(spark, scratch):
    edge_policies(spark, scratch)
    out = os.path.join(scratch, "numeric")
    P.policy_export_numeric_order(spark, scratch, output_path=out)
    with open(csv_files(out)[0], newline="") as fh:
        ages = [r[4] for r in list(csv.reader(fh))[1:]]
    assert ages == ["0.69", ".6", "0.5", "0.50", " 0.3", "0.05", "5e-2", "0", "-0.1"]


def test_many_tasks_sort_what_one_partition_gathers(spark):
    numbers = spark.range(0, 20_000, 1, 8).select((F.col("id") * 7919 % 20_000).alias("id"))
    got = ordering.in_one_partition(numbers, ["id"])
    assert got.rdd.getNumPartitions() == 1
    assert [r.id for r in got.collect()] == list(range(20_000))
    assert "Sort" not in got._jdf.queryExecution().executedPlan().toString()  # the gathering task keeps no rows


def test_table_dump_keeps_null_and_empty_apart(spark, scratch):
    # Made-up awkward text: separators, quotes, empty, NULL, padding and a line break.
    models = ["a,b", 'say "hi"', "", None, " pad ", "x\ny", "Ünïcødé"]
    rows = [(f"ID{i:010d}", "0.1", 1.0, 1, m, 0, None) for i, m in enumerate(models)]
    spark.createDataFrame(rows, P.POLICY_SCHEMA).write.parquet(os.path.join(scratch, "car_policies.parquet"))
    out = os.path.join(scratch, "dump")
    got = P.table_dump(spark, scratch, output_path=out)
    def show(m):
        return "<null>" if m is None else m

    assert sorted(show(r["model"]) for r in got.collect()) == sorted(show(m) for m in models)
    assert len(csv_files(out)) == 1
    text = open(csv_files(out)[0]).read()
    assert '"say ""hi"""' in text and '"a,b"' in text and ', pad ,' in text


def test_table_dump_rows(spark, tables, scratch):
    got = P.table_dump(spark, tables, output_path=os.path.join(scratch, "d"))
    assert rows_of(got) == duck_rows(tables, P.POLICY_ROWS_SQL, ["car_policies"])


def test_key_check_matches_reference_sql_and_splits(spark, each_tables):
    tables = each_tables
    got = P.policy_key_check(spark, tables)
    assert rows_of(got) == duck_rows(tables, P.POLICY_KEY_CHECK_SQL, ["car_policies"])
    valid, flagged = split_by_status(got)
    assert valid.count() + flagged.count() == got.count()


def test_key_check_edge_rows(spark):
    rows = [("a", "0.5"), ("a", "0.50"), ("a", "0.5"), ("b", ""), ("b", None), (None, "1"), ("c", " "), ("d", "1")]
    got = tag_keys(spark.createDataFrame(rows, "k string, s string"), ["k", "s"])
    status = sorted((r["k"] or "", r["s"] or "", r["status"]) for r in got.collect())
    assert status == sorted([("a", "0.5", "duplicate_key"), ("a", "0.50", "valid"), ("a", "0.5", "duplicate_key"),
                             ("b", "", "missing_key"), ("b", "", "missing_key"), ("", "1", "missing_key"),
                             ("c", " ", "valid"), ("d", "1", "valid")])


def test_preview(spark, each_tables):
    tables = each_tables
    assert rows_of(P.policy_preview(spark, tables)) == duck_rows(tables, P.POLICY_PREVIEW_SQL, ["car_policies"])


def test_pack_items_round_trip(spark, each_tables):
    tables = each_tables
    source = spark.read.parquet(os.path.join(tables, "car_policies.parquet"))
    packed = P.policy_pack_items(spark, tables)
    back = packed.select(*[F.try_variant_get("item", f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
                           for f in P.POLICY_SCHEMA.fields])
    assert rows_of(back) == rows_of(source)
    one = json.loads(packed.select(F.to_json("item")).filter(F.col("item").isNotNull()).first()[0])
    assert all(v is not None for v in one.values())


def test_segment_json_export(spark, tables, scratch):
    out = os.path.join(scratch, "seg")
    got = P.policy_segment_json_export(spark, tables, output_path=out)
    assert rows_of(got) == duck_rows(tables, P.POLICY_ROWS_SQL, ["car_policies"])
    folders = {d for d in os.listdir(out) if d.startswith("segment=")}
    assert "segment=__HIVE_DEFAULT_PARTITION__" in folders
    line = open(glob.glob(os.path.join(out, "segment=*", "*.json"))[0]).readline()
    assert "segment" not in json.loads(line)


def test_catalog_name():
    assert catalog_name("demo-", "Policy-Items") == "demo_policy_items"


def test_key_check_with_a_hot_key(spark):
    # A third of the rows share one key; every row must still be tagged exactly.
    rows = [("HOT", "0.5")] * 3000 + [(f"K{i}", "0.5") for i in range(6000)] + [("K1", "0.5")]
    got = tag_keys(spark.createDataFrame(rows, "k string, s string").repartition(16), ["k", "s"])
    counts = {r["status"]: r["count"] for r in got.groupBy("status").count().collect()}
    assert counts == {"duplicate_key": 3002, "valid": 5999}


def test_empty_export_writes_one_header_only_file(spark, scratch):
    spark.createDataFrame([("ID0000000001", "0.9", 1.0, 1, "M1", 0, "A")], P.POLICY_SCHEMA).write.parquet(
        os.path.join(scratch, "car_policies.parquet"))
    out = os.path.join(scratch, "export")
    assert P.policy_export(spark, scratch, output_path=out).count() == 0
    files = csv_files(out)
    assert len(files) == 1
    assert open(files[0]).read().strip() == ",".join(P.EXPORT_COLUMNS)


def test_unreadable_ages_are_counted(spark, scratch):
    from itemflow.operators.projection import unreadable_numbers
    edge_policies(spark, scratch)
    df = spark.read.parquet(os.path.join(scratch, "car_policies.parquet"))
    row = unreadable_numbers(df, "age_of_car").first()
    assert (row["n_null"], row["n_unreadable"]) == (1, 4)
